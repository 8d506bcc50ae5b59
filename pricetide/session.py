"""Session settings and the shared work folder.

Jobs that write tables (price table, issues, checkpoints of streams) need a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; the jobs read it from the session and never invent
one. Only a local-mode session without that setting (tests, a laptop run) gets
a fresh temporary folder, registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; `builder()` applies them and the
# README lists them for cluster submissions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    # Response bodies are kilobytes of JSON each; smaller reader batches keep
    # the vectorized reader's buffers bounded per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
}


def builder(app_name: str = "pricetide", master: str | None = None, shuffle_partitions: int | None = None):
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, ready for ``checkpoint()``.

    Reads ``spark.checkpoint.dir``, or the checkpoint folder already set on the
    SparkContext. A local-mode session that has neither gets a fresh temporary
    folder; a cluster session without the setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pricetide-"))
    return context.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a writing job uses: `out_dir` when given, else a new folder per call.

    The session can checkpoint afterwards in either case.
    """
    root = checkpoint_root(spark)
    if out_dir:
        return out_dir.rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """`df` written once as Parquet under the shared folder, in partitions by `parts`, and read back.

    Cuts the lineage: a lost executor costs a read of the files, not the work
    that led to them.
    """
    path = job_dir(df.sparkSession, name)
    df.write.partitionBy(*parts).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
