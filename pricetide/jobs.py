"""Runnable jobs: one function of (spark, base_dir) per report, table or write.

`base_dir` is the folder holding the landed tables (`account_list`,
`account_service_data`, `responses`, `refresh_requests`). Keyword arguments
carry the job's parameters with their defaults. Writing jobs also take
`out_dir`; without it they write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import accounts as acc
from pricetide.operators import enrich
from pricetide.plans import batches, offboarding, periods, repairs, reports, runs
from pricetide.plans import refresh as rf
from pricetide.plans import requests as rq
from pricetide.plans import snapshot as snap
from pricetide.sources.feeds import Feeds
from pricetide.sources.tables import Tables
from pricetide.streaming import landing as _landing

DEFAULT_RUN_DATE = "2026-11-25"


def _feeds(spark, base_dir, endpoints) -> Feeds:
    return Feeds(Tables(spark, base_dir).responses(endpoints=endpoints))


# --- accounts ------------------------------------------------------------------

def resolve_accounts(spark: SparkSession, base_dir: str, selector="all") -> DataFrame:
    """Accounts a refresh with `selector` processes, with campaign and application ids (no tokens)."""
    t = Tables(spark, base_dir)
    return acc.resolve_accounts(t.accounts, t.attributes, selector)


def app_id_owners(spark: SparkSession, base_dir: str, selector="all") -> DataFrame:
    """Per OAuth application id: the account the refresh uses and how many candidates share it."""
    t = Tables(spark, base_dir)
    o = acc.app_id_owners(acc.candidates(t.accounts, selector), t.attributes)
    return o.select(F.col("app_id").alias("oauth_client_id"), "owner_account_id", "sharing_accounts")


def shared_app_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active accounts skipped because a lower id uses the same application id."""
    t = Tables(spark, base_dir)
    return acc.shared_app_accounts(t.accounts, t.attributes)


def credential_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts storing a credential attribute more than once with different values."""
    return acc.credential_conflicts(Tables(spark, base_dir).attributes)


def incomplete_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking survivors that cannot be refreshed for lack of a token or campaign id."""
    t = Tables(spark, base_dir)
    return acc.incomplete_credentials(t.accounts, t.attributes)


def ordered_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credential attribute rows of the ranking survivors, sorted by account and attribute."""
    t = Tables(spark, base_dir)
    return acc.ordered_attributes(t.accounts, t.attributes)


def shared_campaign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign ids shared by several chosen accounts (they would share price-table partitions)."""
    t = Tables(spark, base_dir)
    return acc.shared_campaign_ids(t.accounts, t.attributes)


def registry_status_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts skipped only because their status is not exactly 'Active'."""
    return acc.registry_status_audit(Tables(spark, base_dir).accounts)


# --- responses and feeds -----------------------------------------------------------

successful_responses = runs.successful_responses
feed_pages = runs.feed_pages
late_landed_responses = runs.late_landed_responses
feed_health = runs.feed_health
page_chain_breaks = runs.page_chain_breaks
missing_runs = runs.missing_runs
orphan_responses = runs.orphan_responses


def catalog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entry of the counted catalogue pages."""
    return enrich.catalog_entries(_feeds(spark, base_dir, ("mappings",)).mappings())


def ready_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted catalogue entries whose mapping carries a market SKU (the ready ones)."""
    return catalog_entries(spark, base_dir).where(F.col("product_id").isNotNull())


def price_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per offer of the counted price pages, with validity and VAT rate."""
    return enrich.price_offers(_feeds(spark, base_dir, ("offers",)).offers())


def buybox_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per priced BUYBOX suggestion of successful batches."""
    items = _feeds(spark, base_dir, ("suggestions",)).buybox()
    return items.dropDuplicates(["account_id", "run_date", "seq", "pos", "sub_pos"]).drop("ord")


def tariff_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tariff of each valid shop-SKU entry of successful batches."""
    items = _feeds(spark, base_dir, ("tariffs",)).tariffs()
    return items.dropDuplicates(["account_id", "run_date", "seq", "pos", "sub_pos"]).drop("ord")


def account_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """First catalogue entry per product of every account run."""
    return enrich.account_catalog(_feeds(spark, base_dir, ("mappings",)).mappings()).drop("first_ord")


def latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price, old price and VAT rate per product after applying valid offers in order."""
    return enrich.latest_prices(_feeds(spark, base_dir, ("offers",)).offers()).drop("first_unknown_vat")


def latest_buybox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last buy-box price suggested per product."""
    return enrich.latest_buybox(_feeds(spark, base_dir, ("suggestions",)).buybox())


def latest_tariffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last sales fee, fulfilment amount and acquiring percent per product and shop SKU."""
    return enrich.latest_tariffs(_feeds(spark, base_dir, ("tariffs",)).tariffs())


def duplicate_catalog_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products listed under several catalogue entries in a run."""
    return enrich.duplicate_catalog_products(_feeds(spark, base_dir, ("mappings",)).mappings())


def offers_outside_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid price offers of products missing from the account's catalogue that run."""
    f = _feeds(spark, base_dir, ("mappings", "offers"))
    return enrich.offers_outside_catalog(f.mappings(), f.offers())


rejected_account_runs = snap.rejected_account_runs


# --- snapshot, issues and writes ---------------------------------------------------

def price_snapshot(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, selector="all") -> DataFrame:
    """Price table rows of one run date for all chosen accounts."""
    return snap.price_snapshot(spark, base_dir, run_date, selector)


def ingest_issues(spark: SparkSession, base_dir: str, run_date=DEFAULT_RUN_DATE, selector="all") -> DataFrame:
    """Data issues of one run."""
    return snap.ingest_issues(spark, base_dir, run_date, selector)


refresh_prices = rf.refresh_prices
scheduled_daily_refresh = rf.scheduled_daily_refresh
backfill_price_history = rf.backfill_price_history
export_price_json = rf.export_price_json
current_prices_upsert = rf.current_prices_upsert
dedupe_landed_responses = rf.dedupe_landed_responses
parsed_responses = rf.parsed_responses
price_table_compaction = rf.price_table_compaction

restate_late_runs = repairs.restate_late_runs
refetch_requests = repairs.refetch_requests
scope_to_accounts = repairs.scope_to_accounts
offboard_tenant = offboarding.offboard_tenant
gap_filled_prices = periods.gap_filled_prices
price_validity_periods = periods.price_validity_periods

# --- request planning -----------------------------------------------------------------

catalog_chunks = batches.catalog_chunks
suggestion_requests = batches.suggestion_requests
tariff_requests = batches.tariff_requests
quota_windows = batches.quota_windows

validate_refresh_requests = rq.validate_refresh_requests
request_run_dates = rq.request_run_dates
refresh_request_scope = rq.refresh_request_scope
serve_refresh_requests = rq.serve_refresh_requests

# --- history reports ------------------------------------------------------------------


def _history(spark, base_dir):
    return snap.price_history(spark, base_dir)


def account_run_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and date: products and how many got each enrichment."""
    return reports.account_run_coverage(_history(spark, base_dir))


def vat_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, date and VAT rate: products."""
    return reports.vat_mix(_history(spark, base_dir))


def fee_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and date: mean fees and priced products with a fee."""
    return reports.fee_profile(_history(spark, base_dir))


def buybox_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and date: products above, at or below their buy-box price."""
    return reports.buybox_gap(_history(spark, base_dir))


def product_proceeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, date and priced product: marketplace fees and what is left after them."""
    return reports.product_proceeds(_history(spark, base_dir))


def sku_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market SKU and date with several sellers: the price spread."""
    return reports.sku_price_spread(_history(spark, base_dir))


def suspicious_prices(spark: SparkSession, base_dir: str, factor: float = 5, min_peers: int = 3) -> DataFrame:
    """Prices far from what the other sellers of the product ask that day, as a mistyped price is."""
    return reports.suspicious_prices(_history(spark, base_dir), factor, min_peers)


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose price, old price or VAT changed since their previous snapshot."""
    return reports.price_changes(_history(spark, base_dir))


def catalog_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and date: products added and removed since the previous snapshot."""
    return reports.catalog_churn(_history(spark, base_dir))


def approx_distinct_products_by_tenant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and date: estimated distinct market SKUs listed."""
    return reports.approx_distinct_products_by_tenant(_history(spark, base_dir), Tables(spark, base_dir).accounts)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and date: approximate price quartiles and 95th percentile."""
    return reports.approx_price_quantiles(_history(spark, base_dir))


tenant_daily_summary = reports.tenant_daily_summary

# --- streaming -------------------------------------------------------------------------

stream_dedupe_responses = _landing.stream_dedupe_responses
stream_price_snapshots = _landing.stream_price_snapshots
stream_ingest_issues = _landing.stream_ingest_issues
stream_feed_health = _landing.stream_feed_health
