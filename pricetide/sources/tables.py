"""Scans of the landed input tables with explicit schemas.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame. Filters and projections applied later are pushed into the Parquet
scan by Catalyst (row-group statistics; partition pruning when the responses
are stored partitioned by run_date and endpoint).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricetide import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` under `base_dir`: `<name>.parquet` file or folder, else `<name>`."""
    p = os.path.join(base_dir, f"{name}.parquet")
    if os.path.exists(p) or "://" in base_dir:
        return p
    alt = os.path.join(base_dir, name)
    return alt if os.path.exists(alt) else p


def read_account_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account registry: id, tenant (client_id), status text and descriptive fields."""
    return spark.read.schema(schemas.ACCOUNT_LIST).parquet(table_path(base_dir, "account_list"))


def read_account_service_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entity-attribute-value rows: 3 token, 4 OAuth application id, 5 campaign id."""
    return spark.read.schema(schemas.ACCOUNT_SERVICE_DATA).parquet(
        table_path(base_dir, "account_service_data"))


def read_responses(spark: SparkSession, base_dir: str, run_date=None, endpoints=None) -> DataFrame:
    """Landed API responses, one row per page or batch (copies possible).

    `run_date` and `endpoints` narrow the scan; both are pushed to Parquet.
    """
    df = spark.read.schema(schemas.RESPONSES).parquet(table_path(base_dir, "responses"))
    if run_date is not None:
        df = df.where(df.run_date == _as_date(run_date))
    if endpoints is not None:
        df = df.where(df.endpoint.isin(list(endpoints)))
    return df


def read_refresh_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw bodies of on-demand refresh requests."""
    return spark.read.schema(schemas.REFRESH_REQUESTS).parquet(table_path(base_dir, "refresh_requests"))


def _as_date(value):
    import datetime as _dt
    from pyspark.sql import functions as F

    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


class Tables:
    """The three landed inputs of a refresh, read lazily from one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @property
    def accounts(self) -> DataFrame:
        return read_account_list(self.spark, self.base_dir)

    @property
    def attributes(self) -> DataFrame:
        return read_account_service_data(self.spark, self.base_dir)

    def responses(self, run_date=None, endpoints=None) -> DataFrame:
        return read_responses(self.spark, self.base_dir, run_date, endpoints)

    @property
    def requests(self) -> DataFrame:
        return read_refresh_requests(self.spark, self.base_dir)
