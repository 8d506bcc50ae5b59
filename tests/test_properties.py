import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_dir
from pricetide import jobs


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_shuffled_landing_gives_same_results(spark, tmp_dir):
    base = f"{data_dir()}/odd"
    for name in ("account_list", "account_service_data", "refresh_requests"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    spark.read.parquet(f"{base}/responses.parquet").orderBy(F.rand(7)).repartition(5) \
        .write.parquet(os.path.join(tmp_dir, "responses.parquet"))
    day = dt.date(2026, 11, 25)
    for name in ("price_snapshot", "ingest_issues", "feed_pages", "account_catalog", "latest_prices",
                 "latest_tariffs", "catalog_chunks"):
        fn = getattr(jobs, name)
        args = (day,) if name in ("price_snapshot", "ingest_issues") else ()
        assert _rows(fn(spark, tmp_dir, *args)) == _rows(fn(spark, base, *args)), name


def test_snapshot_key_unique_and_enrichment_keeps_rows(spark):
    base = f"{data_dir()}/sf0.01"
    hist = jobs.backfill_price_history(spark, base)
    assert hist.count() == hist.select("account_id", "date", "product_id").distinct().count()
    cat = jobs.account_catalog(spark, base)
    chosen = jobs.resolve_accounts(spark, base).select("account_id")
    withheld = jobs.rejected_account_runs(spark, base).select("account_id", "run_date").distinct()
    expected = cat.join(chosen, "account_id", "left_semi").join(withheld, ["account_id", "run_date"], "left_anti")
    assert hist.count() == expected.count()
