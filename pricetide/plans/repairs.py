"""Repairs of incomplete and outdated runs.

A refresh keeps what it got: it never repeats a failed request, and it never
looks back at a day whose responses came late. `refetch_requests` lists what to
ask for again; `restate_late_runs` corrects the tables that were published
before the last responses landed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import batching
from pricetide.operators.responses import FEED_KEY, PAGED_ENDPOINTS, SNAPSHOT_ENDPOINTS, late_flag
from pricetide.plans.snapshot import account_snapshots, chosen_accounts, dated_accounts, responses_of, run_dates
from pricetide.schemas import PRICE_COLUMNS
from pricetide.session import job_dir, staged
from pricetide.sources import sinks
from pricetide.sources.feeds import Feeds, counted_lists, land_responses, typed_responses
from pricetide.sources.tables import Tables

RUN_KEY = ["account_id", "run_date"]
ROW_KEY = ["account_id", "date", "product_id"]
VALUES = PRICE_COLUMNS[PRICE_COLUMNS.index("offer_id"):PRICE_COLUMNS.index("equering_cost") + 1]


def scope_to_accounts(spark: SparkSession, base_dir: str, selector="all") -> DataFrame:
    """The landed responses that a refresh of `selector` works on, once each, with the campaign id of their account."""
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t, selector).select("account_id", "campaign_id")
    columns = [*FEED_KEY, "seq", "campaign_id", "http_status", "body"]
    return t.responses(endpoints=SNAPSHOT_ENDPOINTS).join(chosen, "account_id").select(*columns) \
        .dropDuplicates([*FEED_KEY, "seq"])


def snapshot_changes(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Rows that were added, removed or changed between two snapshots, with the restated values.

    Only columns from offer_id to equering_cost are compared; null equals null.
    """
    old = published.select(*ROW_KEY, F.struct(*VALUES).alias("old"))
    new = restated.select(*ROW_KEY, F.struct(*VALUES).alias("new"))
    both = old.join(new, ROW_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*ROW_KEY, change.alias("change"), "new.*")


def restate_late_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct the published price table for responses that landed after their run's day.

    Only account runs with late responses are built again, once without and
    once with them. Those that differ replace their rows in
    `<out>/price_table`; where there is no such table yet, it is first published
    from what landed in time. Returns the corrections, a row per product that
    was added, removed or changed.
    """
    root = job_dir(spark, "restate_late_runs", out_dir)
    table = f"{root}/price_table"
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t).select("account_id", "campaign_id")
    parsed = land_responses(responses_of(t, chosen), f"{root}/parsed_responses").join(chosen, "account_id", "left_semi")
    late = late_flag(F.col("run_date"), F.col("landed_at"))
    sinks.finish_writes(spark, table)
    if sinks.if_written(sinks.read_price_table, spark, table) is None:
        sinks.replace_dates(account_snapshots(Feeds(parsed.where(~late)), chosen), table, run_dates(parsed))

    late_runs = staged(parsed.where(late).select(*RUN_KEY).distinct(), "late-runs")
    affected = staged(parsed.join(late_runs, RUN_KEY, "left_semi"), "late-responses")
    restated = staged(account_snapshots(Feeds(affected), chosen), "restated-prices")
    published = account_snapshots(Feeds(affected.where(~late)), chosen)
    changes = staged(snapshot_changes(published, restated).join(
        chosen.select("account_id", F.col("campaign_id").alias("api_id")), "account_id"), "corrections")
    runs = changes.select("account_id", "date", "api_id").distinct()
    sinks.replace_account_runs(restated.join(runs, ["account_id", "date"], "left_semi"), table, runs)
    return changes.select(*ROW_KEY, "change", *VALUES, "api_id")


def repairable_runs(feeds: Feeds, runs: DataFrame) -> DataFrame:
    """`runs` without the withheld ones, which more responses would not help."""
    return staged(runs.join(feeds.rejected().select(*RUN_KEY), RUN_KEY, "left_anti"), "runs")


def page_requests(feeds: Feeds, runs: DataFrame) -> DataFrame:
    """A request per run and paged feed whose last counted page names a next one, or that has no counted page."""
    wanted = runs.withColumn("endpoint", F.explode(F.array(*map(F.lit, PAGED_ENDPOINTS))))
    bounds = feeds.bounds.select(*FEED_KEY, "bound", (F.col("last_page") + 1).alias("whole"))
    broken = wanted.join(bounds, FEED_KEY, "left").where(~F.coalesce(F.col("bound") == F.col("whole"), F.lit(False)))
    pages = feeds.status.where("ok").select(*FEED_KEY, (F.col("seq") + 1).alias("bound"), "next_page_token").distinct()
    return broken.join(pages, [*FEED_KEY, "bound"], "left").select(
        *RUN_KEY, "endpoint", F.lit(0).cast("long").alias("part"), F.coalesce("next_page_token", F.lit("")).alias("page_token"),
        F.lit(None).cast("string").alias("body"))


def unanswered_products(feeds: Feeds, runs: DataFrame, endpoint: str) -> DataFrame:
    """The catalogue products that no successful batch of `endpoint` answered, in runs where one failed or none landed."""
    landed = feeds.status.where(F.col("endpoint") == endpoint).groupBy(*RUN_KEY).agg(F.min("ok").alias("whole"))
    open_runs = runs.join(landed.where("whole"), RUN_KEY, "left_anti")
    answered = counted_lists(feeds.typed, endpoint).select(*RUN_KEY, F.explode("items.product_id").alias("product_id")).distinct()
    return feeds.catalog().join(open_runs, RUN_KEY, "left_semi").join(answered, [*RUN_KEY, "product_id"], "left_anti")


def _batch_requests(feeds: Feeds, runs: DataFrame, endpoint: str) -> DataFrame:
    """Requests for the products that `endpoint` still owes."""
    missing = unanswered_products(feeds, runs, endpoint)
    suggestions = endpoint == "suggestions"
    chunked = batching.chunks(missing, batching.SUGGESTION_BATCH if suggestions else batching.TARIFF_BATCH)
    bodies = batching.suggestion_bodies(chunked) if suggestions else batching.tariff_bodies(chunked)
    return bodies.select(*RUN_KEY, F.lit(endpoint).alias("endpoint"), F.col("chunk").alias("part"),
                         F.lit(None).cast("string").alias("page_token"), "body")


def refetch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requests to send again so that incomplete runs become complete.

    Paged feeds go on from the token of their last counted page, or from the
    start. Suggestions and tariffs are asked for the catalogue products that no
    batch answered. Withheld runs are left out, as more pages would not help.
    """
    t = Tables(spark, base_dir)
    chosen = chosen_accounts(t).select("account_id", "campaign_id")
    feeds = Feeds(staged(typed_responses(responses_of(t, chosen)), "parsed-responses"))
    runs = repairable_runs(feeds, dated_accounts(chosen, run_dates(t.responses())))
    requests = [page_requests(feeds, runs), *(_batch_requests(feeds, runs, e) for e in ("suggestions", "tariffs"))]
    return reduce(DataFrame.unionByName, requests).join(chosen, "account_id").select(
        *RUN_KEY, "endpoint", "part", "campaign_id", "page_token", "body")
