"""The price history as other tables: without holes, and as periods of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide import schemas
from pricetide.plans.refresh import backfill_price_history
from pricetide.plans.repairs import RUN_KEY, page_requests, repairable_runs, unanswered_products
from pricetide.plans.snapshot import account_snapshots, chosen_accounts, dated_accounts, responses_of, run_dates
from pricetide.session import job_dir, staged
from pricetide.sources import sinks
from pricetide.sources.feeds import Feeds, typed_responses
from pricetide.sources.tables import Tables

PRODUCT = ["account_id", "product_id"]

# --- a history without holes ---------------------------------------------------------

# Values that come from one feed go together: (columns, column with the date they are from, column that says they were lost).
_FEED_VALUES = [
    (["price", "old_price", "vat"], "prices_from", "lost_prices"),
    (["recommended_price"], "buybox_from", "lost_buybox"),
    (["sales_percent", "fbo_fulfillment_amount", "equering_cost"], "fees_from", "lost_fees"),
]
_FILLED = T.StructType([*schemas.PRICE_TABLE, *(T.StructField(since, T.DateType()) for _, since, _ in _FEED_VALUES)])


def fill_from_previous(today: DataFrame, previous: DataFrame, day: dt.date, incomplete: DataFrame) -> DataFrame:
    """One day's rows, with what the run lost taken from the `previous` day's result.

    `today` has the price columns and a flag per feed that says whether the
    row's values were lost. Accounts in `incomplete` lost a part of their
    catalogue, so their products that are missing today stay.
    """
    before = previous.select(*PRODUCT, F.struct(*_FILLED.names).alias("before"))
    rows = today.join(before, PRODUCT, "left")
    same_offer = F.col("offer_id").eqNullSafe(F.col("before.offer_id"))
    filled = {}
    for columns, since, lost in _FEED_VALUES:
        take = F.col(lost) & F.col("before").isNotNull() & (same_offer if lost == "lost_fees" else F.lit(True))
        filled |= {c: F.when(take, F.col(f"before.{c}")).otherwise(F.col(c)) for c in columns}
        filled[since] = F.when(take, F.col(f"before.{since}")).otherwise(F.col("date"))
    missing = previous.join(incomplete, "account_id", "left_semi").join(today, PRODUCT, "left_anti")
    return rows.withColumns(filled).select(*_FILLED.names).unionByName(missing.withColumn("date", F.lit(day)))


def gap_filled_prices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price history in which lost products and values keep their last known state.

    A run loses products when its catalogue breaks off or the account is
    withheld, and values when requests for them failed. Each day is filled from
    the day before, which was filled itself, and written to
    `<out>/gap_filled_prices`. The `_from` columns tell how old the values are.
    """
    root = job_dir(spark, "gap_filled_prices", out_dir)
    t = Tables(spark, base_dir)
    chosen, days = chosen_accounts(t), run_dates(t.responses())
    feeds = Feeds(staged(typed_responses(responses_of(t, chosen)), "parsed-responses"))
    all_runs = dated_accounts(chosen, days)
    runs = repairable_runs(feeds, all_runs)
    broken = staged(page_requests(feeds, runs).select(*RUN_KEY, "endpoint"), "broken-feeds")
    whole = runs.join(broken.where("endpoint = 'mappings'"), RUN_KEY, "left_anti")
    incomplete = staged(all_runs.join(whole, RUN_KEY, "left_anti"), "incomplete-catalogues")

    def lost(found: DataFrame, flag: str) -> DataFrame:
        return found.withColumnRenamed("run_date", "date").withColumn(flag, F.lit(True))

    rows = account_snapshots(feeds, chosen) \
        .join(lost(broken.where("endpoint = 'offers'").select(*RUN_KEY), "lost_prices"), ["account_id", "date"], "left")
    for endpoint, flag in (("suggestions", "lost_buybox"), ("tariffs", "lost_fees")):
        products = unanswered_products(feeds, runs, endpoint).select(*RUN_KEY, "product_id")
        rows = rows.join(lost(products, flag), [*PRODUCT, "date"], "left")
    rows = rows.withColumns({flag: F.coalesce(flag, F.lit(False)) for _, _, flag in _FEED_VALUES})
    rows = staged(rows.withColumn("lost_prices", F.col("lost_prices") & F.col("vat").isNull()), "snapshots", "date")

    made, previous = job_dir(spark, "filled-days"), spark.createDataFrame([], _FILLED)
    previous.write.partitionBy("date").parquet(made)
    for day in days:
        of_day = incomplete.where(F.col("run_date") == F.lit(day))
        filled = fill_from_previous(rows.where(F.col("date") == F.lit(day)), previous, day, of_day)
        filled.drop("date").write.parquet(f"{made}/date={day}")
        previous = spark.read.schema(_FILLED).parquet(f"{made}/date={day}").withColumn("date", F.lit(day))
    path, dates = f"{root}/gap_filled_prices", dated_accounts(spark.range(1).withColumnRenamed("id", "account_id"), days)
    sinks.replace_partitions(spark.read.schema(_FILLED).parquet(made), path, _FILLED, ["date"],
                             dates.select(F.col("run_date").alias("date")))
    return spark.read.schema(_FILLED).parquet(path).select(*_FILLED.names)


# --- periods of validity ---------------------------------------------------------------

VALUES = [c for c in schemas.PRICE_COLUMNS if c not in (*PRODUCT, "shop_id", "date")]
OPEN = dt.date(9999, 12, 31)
# `ended` is the snapshot date that ended the period. Closed periods never change, and a new day only adds
# the partition of those it ends and rewrites the open ones.
_PERIODS = T.StructType([*(schemas.PRICE_TABLE[c] for c in [*PRODUCT, *VALUES]), T.StructField("valid_from", T.DateType()),
                         T.StructField("valid_to", T.DateType()), T.StructField("snapshots", T.LongType()),
                         T.StructField("ended", T.DateType())])


def joined_periods(pieces: DataFrame) -> DataFrame:
    """Join periods of equal rows that follow each other in their account's snapshot dates.

    A single snapshot row is a period of one day. Pieces of one account must not
    overlap, apart from ending on the same date.
    """
    of_account = Window.partitionBy("account_id").orderBy("valid_to")
    dates = pieces.select("account_id", "valid_to").distinct().select(
        "*", F.lag("valid_to").over(of_account).alias("date_before"), F.lead("valid_to").over(of_account).alias("date_after"))
    of_product = Window.partitionBy(*PRODUCT).orderBy("valid_to")
    rows = pieces.join(dates, ["account_id", "valid_to"]).withColumn("row", F.struct(*VALUES))
    goes_on = F.lag("row").over(of_product).eqNullSafe(F.col("row")) & (F.lag("valid_to").over(of_product) == F.col("date_before"))
    rows = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(of_product))
    periods = rows.groupBy(*PRODUCT, "period").agg(
        F.first("row").alias("row"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.sum("snapshots").alias("snapshots"), F.max_by("date_after", "valid_to").alias("ended"))
    return periods.select(*PRODUCT, "row.*", "valid_from", "valid_to", "snapshots", F.coalesce("ended", F.lit(OPEN)).alias("ended"))


def add_to_periods(snapshots: DataFrame, path: str) -> None:
    """Add snapshot rows to the period table at `path`, with the result that building it anew would give.

    Rows that are not newer than their account's latest date in the table count
    as added before and change nothing. To correct an old date, build a new table.
    """
    spark = snapshots.sparkSession
    sinks.finish_writes(spark, path)
    new = snapshots.select(*PRODUCT, *VALUES, F.col("date").alias("valid_from"), F.col("date").alias("valid_to"),
                           F.lit(1).cast("long").alias("snapshots"))
    table = sinks.if_written(spark.read.schema(_PERIODS).parquet, path)
    if table is None:
        rows = staged(joined_periods(new), "periods")
        sinks.replace_partitions(rows, path, _PERIODS, ["ended"], rows.select("ended").distinct())
        return
    still_open = table.where(F.col("ended") == F.lit(OPEN)).drop("ended")
    latest = still_open.groupBy("account_id").agg(F.max("valid_to").alias("latest"))
    new = staged(new.join(latest, "account_id", "left").where("latest IS NULL OR valid_to > latest").drop("latest"), "new-prices")
    if new.isEmpty():
        return
    rows = staged(joined_periods(still_open.unionByName(new)), "periods")
    touched = rows.select("ended").distinct()
    ended_before = table.where(F.col("ended") != F.lit(OPEN)).join(touched, "ended", "left_semi")
    sinks.replace_partitions(rows.unionByName(ended_before), path, _PERIODS, ["ended"], touched)


def price_validity_periods(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price history as one row for as long as a product's row stays the same.

    Adds the run dates that `<out>/price_periods` lacks and returns that table.
    """
    root = job_dir(spark, "price_validity_periods", out_dir)
    add_to_periods(backfill_price_history(spark, base_dir, root), f"{root}/price_periods")
    table = spark.read.schema(_PERIODS).parquet(f"{root}/price_periods")
    return table.select(*_PERIODS.names[:-1], (F.col("ended") == F.lit(OPEN)).alias("is_current"))
