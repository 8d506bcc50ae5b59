"""Streaming versions of the landing jobs.

The responses arrive as Parquet files in a landing location and are read with
a file stream (files in arrival order). Every job checkpoints its progress in
`<out>/_checkpoints/<job>`, so a restart resumes after the last committed
micro-batch and a replayed batch rewrites the same output.

* `stream_dedupe_responses`: appends each response once to a table partitioned
  by run date and endpoint, comparing a micro-batch with the partitions it touches.
* `stream_price_snapshots` / `stream_ingest_issues`: each micro-batch is parsed
  into a table of typed responses, and the account runs it brings rows for are
  recomputed from everything landed so far. Late pages therefore re-emit the
  snapshot of their own account and date; copies add nothing.
* `stream_feed_health`: counts per hour of `landed_at`, over all rows and over
  the deduplicated table; repeats are their difference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide import schemas
from pricetide.operators.responses import RESPONSE_KEY, SNAPSHOT_ENDPOINTS, envelope, response_cause
from pricetide.plans.snapshot import (
    account_issues, account_snapshots, chosen_accounts, credential_issues, dated_accounts,
)
from pricetide.session import job_dir, staged
from pricetide.sources import sinks
from pricetide.sources.feeds import Feeds, land_responses
from pricetide.sources.tables import Tables, table_path

LANDED_SCHEMA = T.StructType(schemas.RESPONSES.fields + [T.StructField("batch_id", T.LongType())])


def stream_source(path: str) -> str:
    """A file-stream path for `path`: a folder as is, a single file as a glob matching only it."""
    if os.path.isdir(path) or "*" in path or "[" in path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def response_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.RESPONSES)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(stream_source(source))


def _run(query_builder, checkpoint: str, once: bool = True):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def _land_once(spark: SparkSession, source: str, path: str, checkpoint: str) -> DataFrame:
    """Append each response of the stream once to the table at `path`, however late a copy comes.

    A micro-batch is compared with what other batches landed for its run dates
    and endpoints; a replayed batch replaces what it wrote before.
    """
    fields = [f.name for f in schemas.RESPONSES.fields]

    def landed():
        return spark.read.schema(LANDED_SCHEMA).parquet(path)

    def on_batch(batch: DataFrame, batch_id: int):
        parts = batch.select("run_date", "endpoint").distinct().collect()
        rows = batch.dropDuplicates(RESPONSE_KEY)
        if (earlier := sinks.if_written(landed)) is not None:
            touched = F.col("run_date").isin([p.run_date for p in parts]) \
                & F.col("endpoint").isin([p.endpoint for p in parts]) & (F.col("batch_id") != batch_id)
            rows = rows.join(earlier.where(touched).select(*RESPONSE_KEY), RESPONSE_KEY, "left_anti")
        rows.select(*fields, F.lit(batch_id).alias("batch_id")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("run_date", "endpoint", "batch_id").parquet(path)

    _run(response_stream(spark, source).writeStream.foreachBatch(on_batch), checkpoint)
    return landed().select(*fields)


def stream_dedupe_responses(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Land the response stream into a deduplicated table; returns the table."""
    root = job_dir(spark, "stream_dedupe_responses", out_dir)
    return _land_once(spark, source or table_path(base_dir, "responses"), f"{root}/responses",
                      f"{root}/_checkpoints/dedupe")


def _land_runs(batch: DataFrame, chosen: DataFrame, path: str) -> tuple[DataFrame, DataFrame, list]:
    """Parse a micro-batch into the table at `path`: (that table, the chosen account runs it touches, their dates)."""
    rows = batch.where(F.col("endpoint").isin(*SNAPSHOT_ENDPOINTS)).join(chosen, "account_id", "left_semi")
    parsed = land_responses(rows, path)
    runs = staged(batch.select("account_id", "run_date").distinct().join(chosen, "account_id"), "touched-runs")
    return parsed, runs, sorted(r[0] for r in batch.select("run_date").distinct().collect())


def stream_price_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep the price table current from the response stream; returns the table."""
    root = job_dir(spark, "stream_price_snapshots", out_dir)
    t = Tables(spark, base_dir)

    def on_batch(batch: DataFrame, batch_id: int):
        chosen = chosen_accounts(t).select("account_id", "campaign_id")
        parsed, runs, dates = _land_runs(batch, chosen, f"{root}/parsed_responses")
        feeds = Feeds(parsed.where(F.col("run_date").isin(dates)).join(runs, ["account_id", "run_date"], "left_semi"))
        sinks.replace_account_runs(account_snapshots(feeds, chosen), f"{root}/price_table", runs.select(
            "account_id", F.col("run_date").alias("date"), F.col("campaign_id").alias("api_id")))

    s = response_stream(spark, source or table_path(base_dir, "responses"))
    _run(s.writeStream.foreachBatch(on_batch), f"{root}/_checkpoints/prices")
    return sinks.read_price_table(spark, f"{root}/price_table")


_ISSUES = T.StructType([f for f in schemas.ISSUES_TABLE.fields if f.name != "scope"])


def stream_ingest_issues(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Keep the issues table (selector 'all', partitioned by run_date) current from the stream.

    The first rows of a run date bring the issues of all accounts, those without
    any response included; later ones replace those of their own accounts.
    """
    root = job_dir(spark, "stream_ingest_issues", out_dir)
    t = Tables(spark, base_dir)
    table = f"{root}/issues"

    def on_batch(batch: DataFrame, batch_id: int):
        chosen = chosen_accounts(t).select("account_id", "campaign_id")
        parsed, runs, dates = _land_runs(batch, chosen, f"{root}/parsed_responses")
        runs = runs.select("account_id", "run_date")
        sinks.finish_writes(spark, table)
        before = sinks.if_written(spark.read.schema(_ISSUES).parquet, table)
        known = [] if before is None else [r[0] for r in before.select("run_date").distinct().collect()]
        first = [d for d in dates if d not in known]
        runs = runs.union(dated_accounts(chosen, first)).distinct()
        feeds = Feeds(parsed.where(F.col("run_date").isin(dates)).join(runs, ["account_id", "run_date"], "left_semi"))
        issues = account_issues(feeds, runs).unionByName(credential_issues(t, first))
        if before is not None:
            others = before.where(F.col("run_date").isin(dates)).join(runs, ["account_id", "run_date"], "left_anti")
            issues = issues.unionByName(others)
        sinks.replace_partitions(issues, table, _ISSUES, ["run_date"], batch.select("run_date").distinct())

    s = response_stream(spark, source or table_path(base_dir, "responses"))
    _run(s.writeStream.foreachBatch(on_batch), f"{root}/_checkpoints/issues")
    return spark.read.schema(_ISSUES).parquet(table).select(*schemas.ISSUE_COLUMNS)


def _overwrite_to(path: str):
    def write(df: DataFrame, batch_id: int):
        df.write.mode("overwrite").parquet(path)
    return write


def stream_feed_health(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       source: str | None = None) -> DataFrame:
    """Hourly landed, failed and repeated responses per endpoint from the stream."""
    root = job_dir(spark, "stream_feed_health", out_dir)
    src = source or table_path(base_dir, "responses")
    hour = F.window("landed_at", "1 hour").alias("w")

    s = response_stream(spark, src)
    failed = response_cause(F.col("http_status"), F.col("body"), envelope(F.col("body"))) != "ok"
    counts = s.withColumn("failed", failed).groupBy(hour, "endpoint").agg(
        F.count(F.lit(1)).alias("landed"), F.count(F.when(F.col("failed"), 1)).alias("failed"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(f"{root}/counts")),
         f"{root}/_checkpoints/counts")

    firsts = _land_once(spark, src, f"{root}/responses", f"{root}/_checkpoints/firsts")
    f = firsts.groupBy(hour, "endpoint").agg(F.count(F.lit(1)).alias("firsts"))
    c = spark.read.parquet(f"{root}/counts")
    j = c.join(f, ["w", "endpoint"], "left")
    return j.select("endpoint", F.col("w.start").alias("window_start"), "landed", "failed",
                    (F.col("landed") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeats"))
