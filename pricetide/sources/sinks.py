"""Table sinks: partitioned tables with safe writes, and JSON records.

`replace_partitions` is the one way in which a written table changes. The new
rows are first written beside the table, then noted in its journal, and only
then do they take the place of the partitions they touch. A job that stops
before the note leaves the table as it was; one that stops later is completed by
the next write (or by `finish_writes`), which finds the note and the rows. All
other partitions keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide import schemas

PRICE_PARTS = ["date", "api_id"]
ISSUE_PARTS = ["run_date", "scope"]
_JOURNAL = "write string, parts array<string>, schema string, emptied array<string>, done boolean"


def if_written(read, *args):
    """`read(*args)`, or None while the table's folder does not exist."""
    try:
        return read(*args)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _scan(spark: SparkSession, path: str, schema: T.StructType, parts: list[str]) -> DataFrame:
    """The table with its folders; an empty text in a partition column is stored as null and reads as a text again."""
    table = spark.read.schema(schema).parquet(path).withColumn("file", F.col("_metadata.file_path")) \
        .withColumn("file_size", F.col("_metadata.file_size"))
    texts = [p for p in parts if schema[p].dataType == T.StringType()]
    return table.withColumns({p: F.coalesce(p, F.lit("")) for p in texts})


def balanced(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Rows dealt by partition: adaptive execution splits a large one over several writers and merges small ones."""
    return rows.hint("rebalance", *parts)


def _put(spark: SparkSession, path: str, write: str, schema: T.StructType, parts: list[str], emptied: list[str],
         arrange: Callable[[DataFrame, list[str]], DataFrame] = balanced) -> None:
    """Let the noted rows take the place of their partitions; doing it again changes nothing."""
    rows = spark.read.schema(schema).parquet(f"{path}/_writes/{write}")
    arrange(rows, parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name not in parts]))
    for folder in emptied:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def _note(spark: SparkSession, path: str, write: str, schema: T.StructType, parts: list[str], emptied: list[str],
          done: bool) -> None:
    spark.createDataFrame([(write, parts, schema.json(), emptied, done)], _JOURNAL).coalesce(1) \
        .write.mode("append").parquet(f"{path}/_writes/journal")


def finish_writes(spark: SparkSession, path: str) -> None:
    """Complete the writes of the table at `path` that were noted but not finished."""
    journal = if_written(spark.read.schema(_JOURNAL).parquet, f"{path}/_writes/journal")
    if journal is None:
        return
    notes = journal.groupBy("write").agg(F.max("done").alias("done"), F.first("parts").alias("parts"),
                                         F.first("schema").alias("schema"), F.first("emptied").alias("emptied"))
    for n in notes.where("NOT done").collect():
        schema = T.StructType.fromJson(json.loads(n.schema))
        _put(spark, path, n.write, schema, n.parts, n.emptied)
        _note(spark, path, n.write, schema, n.parts, n.emptied, True)


def replace_partitions(rows: DataFrame, path: str, schema: T.StructType, parts: list[str], touched: DataFrame,
                       arrange: Callable[[DataFrame, list[str]], DataFrame] = balanced) -> None:
    """Make `rows` the whole content of the partitions in `touched` (their `parts`) and of those they lie in.

    `rows` may come from the table itself. Partitions that are left without
    rows keep one empty file.
    """
    spark = rows.sparkSession
    finish_writes(spark, path)
    write = uuid.uuid4().hex
    held = f"{path}/_writes/{write}"
    rows.select(*schema.names).write.parquet(held)
    filled = spark.read.schema(schema).parquet(held).select(*parts).distinct()
    folders = _scan(spark, path, schema, parts).select(*parts, F.regexp_replace("file", "/[^/]*$", "").alias("folder")).distinct()
    emptied = folders.join(touched, parts, "left_semi").join(filled, parts, "left_anti").select("folder").distinct()
    emptied = [unquote(r.folder) for r in emptied.collect()]
    _note(spark, path, write, schema, parts, emptied, False)
    _put(spark, path, write, schema, parts, emptied, arrange)
    _note(spark, path, write, schema, parts, emptied, True)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(held)  # frees the space of the second copy


def merge_small_files(spark: SparkSession, path: str, schema: T.StructType, parts: list[str], old: Column,
                      file_bytes: int) -> None:
    """Rewrite the partitions that `old` selects and that hold several files below half of `file_bytes` into fewer."""
    finish_writes(spark, path)
    table = _scan(spark, path, schema, parts).where(old)
    files = table.select(*parts, "file", "file_size").distinct().groupBy(*parts).agg(
        F.count_if(F.col("file_size") < file_bytes / 2).alias("small"), F.count("*").alias("files"),
        F.sum("file_size").alias("bytes")).where("small > 1")
    pieces = files.select(*parts, F.least(F.ceil(F.col("bytes") / file_bytes), F.col("files") - 1).alias("pieces"))
    pieces = spark.createDataFrame(pieces.toArrow(), pieces.schema)  # one row per partition, fixed before the files change
    if pieces.isEmpty():
        return

    def arrange(rows: DataFrame, parts: list[str]) -> DataFrame:
        spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in parts]), "pieces")
        return rows.join(F.broadcast(pieces), parts).withColumn("piece", spread).repartition(*parts, "piece") \
            .select(*rows.columns)

    replace_partitions(table.join(pieces, parts, "left_semi"), path, schema, parts, pieces.select(*parts), arrange)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The price table with declared types (api_id stays text)."""
    return _scan(spark, path, schemas.PRICE_TABLE, PRICE_PARTS).select(*schemas.PRICE_COLUMNS)


def replace_account_runs(snapshot: DataFrame, path: str, account_runs: DataFrame) -> None:
    """Make the price table hold exactly `snapshot` for some accounts on some dates.

    `account_runs` has account_id, date and api_id. Only the campaigns' own
    partitions are written, and those in which the accounts had rows before.
    Rows of other accounts in them stay, and an account without rows loses
    those it had.
    """
    spark = snapshot.sparkSession
    finish_writes(spark, path)
    rows, touched = snapshot.select(*schemas.PRICE_COLUMNS), account_runs.select(*PRICE_PARTS)
    if (before := if_written(read_price_table, spark, path)) is not None:
        days = [r[0] for r in account_runs.select("date").distinct().collect()]
        before, runs = before.where(F.col("date").isin(days)), account_runs.select("account_id", "date").distinct()
        touched = touched.union(before.join(runs, ["account_id", "date"], "left_semi").select(*PRICE_PARTS)).distinct()
        rows = rows.unionByName(before.join(touched, PRICE_PARTS, "left_semi").join(runs, ["account_id", "date"], "left_anti"))
    replace_partitions(rows, path, schemas.PRICE_TABLE, PRICE_PARTS, touched)


def replace_dates(snapshot: DataFrame, path: str, days: list) -> None:
    """Make the price table hold exactly `snapshot` for all accounts on `days`."""
    of_days = F.col("date").isin(days)
    before = if_written(read_price_table, snapshot.sparkSession, path)
    touched = snapshot.limit(0) if before is None else before.where(of_days)
    replace_partitions(snapshot, path, schemas.PRICE_TABLE, PRICE_PARTS, touched.select(*PRICE_PARTS).distinct())


def replace_issues(issues: DataFrame, path: str, runs: DataFrame) -> None:
    """Make the issues table hold exactly `issues` for the run dates and scopes in `runs`, also none at all."""
    replace_partitions(issues, path, schemas.ISSUES_TABLE, ISSUE_PARTS, runs.select(*ISSUE_PARTS))


def read_issues(spark: SparkSession, path: str) -> DataFrame:
    return _scan(spark, path, schemas.ISSUES_TABLE, ISSUE_PARTS).select(*schemas.ISSUES_TABLE.names)


def no_nan(c: Column) -> Column:
    """NaN becomes null, so a sparse record leaves the field out."""
    return F.when(~F.isnan(c), c)


def sparse_json_records(snapshot: DataFrame) -> DataFrame:
    """account_id, product_id, date and `record`: the row as a JSON object without null fields."""
    fields = []
    for f in schemas.PRICE_TABLE.fields:
        if f.name == "account_id":
            continue
        c = F.col(f.name)
        fields.append((no_nan(c) if isinstance(f.dataType, T.DoubleType) else c).alias(f.name))
    return snapshot.select("account_id", "product_id", "date",
                           F.to_json(F.struct(*fields)).alias("record"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write `record` as JSON lines, one folder per date (dynamic overwrite)."""
    balanced(records.select("record", "date"), ["date"]).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("date").text(path)
