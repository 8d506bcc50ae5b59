"""The daily price snapshot and the issues of a run.

`account_snapshots` builds the price rows of every (account, run date) found in
the responses it is given: the catalogue (first entry per product) left-joined
to the latest prices, buy-box prices and tariffs, minus withheld account runs,
stamped with the campaign id, shop id and date. The rows of an account do not
depend on the selector, so one plan serves a single refresh, a backfill over
all dates, and many on-demand requests at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import accounts as acc
from pricetide.operators import enrich
from pricetide.operators.responses import SNAPSHOT_ENDPOINTS
from pricetide.schemas import ISSUE_COLUMNS, PRICE_COLUMNS
from pricetide.session import staged
from pricetide.sources.feeds import Feeds
from pricetide.sources.tables import Tables

PRODUCT_KEY = enrich.PRODUCT_KEY
RUN_KEY = enrich.RUN_KEY
SHOP_ID = 2


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def account_snapshots(feeds: Feeds, chosen: DataFrame) -> DataFrame:
    """Price rows of the chosen accounts for every run date present in `feeds`.

    `chosen` has account_id and campaign_id (one row per account).
    Output columns: the price table columns (account_id first, `date` last).
    """
    catalog = feeds.catalog().select(*PRODUCT_KEY, "offer_id")
    catalog = catalog.join(chosen.select("account_id", "campaign_id"), "account_id")
    withheld = feeds.rejected().select(*RUN_KEY).distinct()
    catalog = catalog.join(withheld, RUN_KEY, "left_anti")
    prices = feeds.prices.drop("offers", "first_unknown_vat")
    buybox = enrich.latest_buybox(feeds.buybox())
    tariffs = enrich.latest_tariffs(feeds.tariffs())
    tariffs = tariffs.select(*[F.col(c).alias("t_" + c) for c in PRODUCT_KEY + ["offer_id"]],
                             *[out for _, _, out in enrich.TARIFF_MEASURES])
    snap = catalog.join(prices, PRODUCT_KEY, "left").join(buybox, PRODUCT_KEY, "left")
    # The shop SKU is compared outside the equi-join keys on purpose: both sides
    # are already hash-partitioned by the product key, and keeping the keys to
    # that set lets the join reuse the partitioning instead of reshuffling.
    same_offer = F.coalesce(F.col("offer_id") == F.col("t_offer_id"), F.lit(False))
    cond = [F.col(c) == F.col("t_" + c) for c in PRODUCT_KEY]
    snap = snap.join(tariffs, cond[0] & cond[1] & cond[2] & same_offer, "left")
    return snap.select(
        "account_id", "product_id", "offer_id", "price", "old_price", "vat", "recommended_price",
        "sales_percent", "fbo_fulfillment_amount", "equering_cost",
        F.col("campaign_id").alias("api_id"), F.lit(SHOP_ID).alias("shop_id"),
        F.col("run_date").alias("date"),
    ).select(*PRICE_COLUMNS)


def chosen_accounts(tables: Tables, selector="all") -> DataFrame:
    """The accounts a refresh processes, resolved once and written down.

    Every feed of a snapshot joins them; each of these joins then reads a small
    table instead of ranking the accounts again.
    """
    return staged(acc.resolve_accounts(tables.accounts, tables.attributes, selector), "accounts")


def responses_of(tables: Tables, chosen: DataFrame, **filters) -> DataFrame:
    """Responses of the chosen accounts; the others are dropped before any body is parsed."""
    responses = tables.responses(endpoints=SNAPSHOT_ENDPOINTS, **filters)
    return responses.join(chosen.select("account_id"), "account_id", "left_semi")


def price_snapshot(spark: SparkSession, base_dir: str, run_date="2026-11-25", selector="all") -> DataFrame:
    """Price table rows of one run date for the accounts `selector` chooses."""
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t, selector)
    feeds = Feeds(responses_of(t, chosen, run_date=as_date(run_date)))
    return account_snapshots(feeds, chosen)


def price_history(spark: SparkSession, base_dir: str, selector="all") -> DataFrame:
    """Price table rows of every run date in the responses (selector 'all' by default)."""
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t, selector)
    feeds = Feeds(responses_of(t, chosen))
    return account_snapshots(feeds, chosen)


def run_dates(responses: DataFrame) -> list[dt.date]:
    """Distinct run dates of the responses (one value per day, so the list stays small)."""
    return sorted(r[0] for r in responses.select("run_date").distinct().collect())


def account_issues(feeds: Feeds, accounts_per_run: DataFrame) -> DataFrame:
    """Feed issues of the given (account_id, run_date) pairs.

    failed_response per failed response of the four snapshot endpoints;
    empty_catalog when no counted catalogue entry exists; invalid_catalog and
    unknown_vat with the first offending entry.
    """
    st = feeds.status.where(~F.col("ok") & F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS)) \
        .select("account_id", "run_date", "endpoint", "seq").distinct() \
        .join(accounts_per_run, RUN_KEY, "left_semi") \
        .withColumn("reason", F.lit("failed_response"))
    with_entries = feeds.catalog_groups.select(*RUN_KEY).distinct()
    empty = accounts_per_run.join(with_entries, RUN_KEY, "left_anti").select(
        *RUN_KEY, F.lit("empty_catalog").alias("reason"), F.lit("mappings").alias("endpoint"),
        F.lit(None).cast("int").alias("seq"))
    rej = feeds.rejected().join(accounts_per_run, RUN_KEY, "left_semi")
    rej = rej.select(*RUN_KEY, "reason",
                     F.when(F.col("reason") == "invalid_catalog", F.lit("mappings"))
                     .otherwise(F.lit("offers")).alias("endpoint"), "seq")
    return st.unionByName(empty).unionByName(rej).select(*ISSUE_COLUMNS)


def dated_accounts(accounts_df: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(account_id, run_date) for each account and each of `dates`."""
    arr = F.array(*[F.lit(d) for d in dates]) if dates else F.array().cast("array<date>")
    return accounts_df.select("account_id", F.explode(arr).alias("run_date"))


def price_runs(chosen: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(account_id, date, api_id) for each chosen account and each of `dates`."""
    runs = dated_accounts(chosen, dates).withColumnRenamed("run_date", "date")
    return runs.join(chosen.select("account_id", F.col("campaign_id").alias("api_id")), "account_id")


def credential_issues(tables: Tables, dates: list[dt.date], selector="all") -> DataFrame:
    """Accounts that each of `dates` could not refresh for lack of a token or campaign id."""
    return dated_accounts(acc.incomplete_credentials(tables.accounts, tables.attributes, selector), dates) \
        .select(*RUN_KEY, F.lit("incomplete_credentials").alias("reason"),
                F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("int").alias("seq"))


def issues_for(tables: Tables, feeds: Feeds, chosen: DataFrame, dates: list[dt.date], selector="all") -> DataFrame:
    """Issues of the accounts that `selector` chooses for each of `dates`, incomplete credentials included."""
    return account_issues(feeds, dated_accounts(chosen, dates)).unionByName(credential_issues(tables, dates, selector))


def ingest_issues(spark: SparkSession, base_dir: str, run_date="2026-11-25", selector="all") -> DataFrame:
    """Issues of one run: failed responses, empty or invalid catalogues, unknown VAT, incomplete credentials."""
    t = Tables(spark, base_dir)
    d = as_date(run_date)
    chosen = chosen_accounts(t, selector)
    feeds = Feeds(responses_of(t, chosen, run_date=d))
    return issues_for(t, feeds, chosen, [d], selector)


def rejected_account_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Withheld account runs over all landed accounts and dates."""
    feeds = Feeds(Tables(spark, base_dir).responses(endpoints=("mappings", "offers")))
    return feeds.rejected()


__all__ = ["account_snapshots", "account_issues", "as_date", "ingest_issues", "issues_for", "price_history",
           "price_snapshot", "rejected_account_runs", "run_dates"]
