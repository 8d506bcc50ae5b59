"""Run reference SQL in DuckDB and compare its rows with a Spark DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["account_list", "account_service_data", "responses", "refresh_requests"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def same_rows(a, b):
    return sorted(a, key=_key) == sorted(b, key=_key)
