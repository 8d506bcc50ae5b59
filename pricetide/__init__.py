"""pricetide: daily marketplace price snapshots built as Spark DataFrame plans.

The package reads the landed inputs of a price refresh (the seller account
registry, its attribute rows, and the raw API responses fetched per account),
and turns them into a date-partitioned price table plus a table of data
issues. Every account and every run date is processed in one declarative plan;
nothing is fetched, looped over per account, or collected on the driver.

Layout:
  sources/    typed scans of the landed tables and the JSON feed flatteners
  functions/  column-level helpers (VAT decoding, ordering keys, dates)
  operators/  relational building blocks (accounts, responses, enrichment)
  plans/      composed jobs (snapshot, refresh, backfill, reports)
  streaming/  Structured Streaming versions of the landing jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
