"""Written tables under interruptions and late responses, on a small refresh traced by hand."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from golden import ATTRIBUTES, EXPECTED, FETCHED, RESPONSES, RUN, write_tables
from pricetide import jobs, schemas
from pricetide.sources import sinks
from pricetide.sources.feeds import Feeds, land_responses, read_parsed
from pricetide.plans.snapshot import account_snapshots

CATALOG = {"status": "OK", "result": {"paging": {}, "offerMappingEntries": [
    {"offer": {"shopSku": "S"}, "mapping": {"marketSku": 7}}]}}


def _files(path):
    return {os.path.join(d, f) for d, _, files in os.walk(path) for f in files if f.startswith("part-") and "_writes" not in d}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_odd_values_stay_with_their_account(spark, tmp_dir):
    """A VAT number that no integer holds withholds its account only; a repeated key is no error."""
    offers = {"status": "OK", "result": {"paging": {}, "offers": [{"marketSku": 7, "price": {"value": 1, "vat": 3000000000}}]}}
    responses = [*RESPONSES, (3, "mappings", 0, CATALOG), (3, "offers", 0, offers)]
    responses = [r for r in responses if r[:3] != (3, "mappings", 0) or r[3] is CATALOG]
    twice = json.dumps(RESPONSES[3][3]).replace('"status": "OK"', '"status": "old", "status": "OK"')  # a middle page
    responses[3] = (*RESPONSES[3][:3], twice)
    write_tables(spark, tmp_dir, responses=responses)
    found = jobs.price_snapshot(spark, tmp_dir, RUN)
    assert _rows(found.select(*found.columns[1:10])) == sorted(EXPECTED, key=str)
    assert [tuple(r) for r in jobs.rejected_account_runs(spark, tmp_dir).collect()] == [(3, RUN, "unknown_vat", 0, 0)]


def test_refresh_writes_only_its_campaigns(spark, tmp_dir, monkeypatch):
    # Account 3 has an empty text as campaign id.
    named = [(a, k, "" if (a, k) == (3, 5) else v) for a, k, v in ATTRIBUTES]
    responses = [r for r in RESPONSES if r[0] == 1] + [(3, "mappings", 0, CATALOG)]
    base, out = write_tables(spark, f"{tmp_dir}/in", attributes=named, responses=responses), f"{tmp_dir}/out"
    assert {r.api_id for r in jobs.refresh_prices(spark, base, "all", RUN, out).collect()} == {"501", ""}
    files, rows = _files(f"{out}/price_table"), _rows(sinks.read_price_table(spark, f"{out}/price_table"))
    assert len(rows) == 7

    # A write that stops before it is noted loses nothing; one that stops afterwards is completed by the next.
    for step in ("_note", "_put"):
        with monkeypatch.context() as stopped:
            stopped.setattr(sinks, step, lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                jobs.refresh_prices(spark, base, 10, RUN, out)
        assert _files(f"{out}/price_table") == files
    sinks.finish_writes(spark, f"{out}/price_table")
    after = _files(f"{out}/price_table")
    assert _rows(sinks.read_price_table(spark, f"{out}/price_table")) == rows
    assert {f for f in files - after if "api_id=501" not in f} == set() and files & after
    sinks.finish_writes(spark, f"{out}/price_table")
    assert _files(f"{out}/price_table") == after


def test_responses_land_once_and_feed_the_snapshot(spark, tmp_dir):
    base = write_tables(spark, f"{tmp_dir}/in", responses=[*RESPONSES, *RESPONSES[:4]])
    landed = spark.read.schema(schemas.RESPONSES).parquet(f"{base}/responses.parquet")
    path = f"{tmp_dir}/parsed"
    assert land_responses(landed.where("seq = 0"), path).count() == 5
    assert land_responses(landed, path).count() == len(RESPONSES)
    files = _files(path)
    assert land_responses(landed, path).count() == len(RESPONSES) and _files(path) == files
    chosen = spark.createDataFrame([(1, "501")], "account_id long, campaign_id string")
    found = account_snapshots(Feeds(read_parsed(spark, path)), chosen)
    assert _rows(found.select(*found.columns[1:10])) == sorted(EXPECTED, key=str)


def test_requests_to_repeat(spark, tmp_dir):
    """Account 1 lost its third price page and a tariff batch; account 3 has no prices."""
    failed = (1, "tariffs", 1, None, 502)
    write_tables(spark, tmp_dir, responses=[*RESPONSES, failed])
    found = {(r.account_id, r.endpoint, r.part): (r.campaign_id, r.page_token, r.body and json.loads(r.body))
             for r in jobs.refetch_requests(spark, tmp_dir).collect()}
    assert found == {(1, "offers", 0): ("501", "p2", None), (3, "offers", 0): ("503", "", None),
                     (1, "tariffs", 0): ("501", None, {"shopSkus": ["C", "D", "E", "Z"]})}


def test_late_responses_correct_published_rows(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    path, out = f"{tmp_dir}/responses.parquet", f"{tmp_dir}/out"
    rows = spark.read.schema(schemas.RESPONSES).parquet(path).collect()
    late = dt.datetime.combine(RUN, dt.time(21))  # midnight in Moscow
    rows = [(*r[:7], late if r.endpoint == "suggestions" or (r.endpoint, r.seq) == ("mappings", 1) else FETCHED) for r in rows]
    rows.append((*rows[0][:7], late))  # a late copy of a page that was in time
    spark.createDataFrame(rows, schemas.RESPONSES).write.parquet(f"{tmp_dir}/late/responses.parquet")
    for table in ("account_list", "account_service_data"):
        os.symlink(f"{tmp_dir}/{table}.parquet", f"{tmp_dir}/late/{table}.parquet")
    changes = jobs.restate_late_runs(spark, f"{tmp_dir}/late", out)
    assert {(r.product_id, r.change, r.recommended_price) for r in changes.collect()} == {
        (100, "changed", 930.0), (102, "added", 70.0), (103, "added", None), (104, "added", None), (0, "added", None)}
    table = sinks.read_price_table(spark, f"{out}/price_table")
    assert _rows(table.select(*table.columns[1:10])) == sorted(EXPECTED, key=str)


def test_small_files_of_old_dates_are_merged(spark, tmp_dir):
    path, days = f"{tmp_dir}/table", [RUN, RUN + dt.timedelta(days=1)]
    rows = [(1, p, f" Ä{p}", None, 0.0, None, None, None, None, None, "5 01", 2, day) for p in range(6) for day in days]
    table = spark.createDataFrame(rows, schemas.PRICE_TABLE)
    table.repartition(3).write.partitionBy("date", "api_id").parquet(path)
    before = _files(path)
    for _ in range(2):
        sinks.merge_small_files(spark, path, schemas.PRICE_TABLE, sinks.PRICE_PARTS, F.col("date") < F.lit(days[1]), 1 << 20)
        after = _files(path)
        assert _rows(sinks.read_price_table(spark, path)) == _rows(table)
        assert sum(f"date={days[0]}" in f for f in after) == 1
        assert {f for f in before if f"date={days[1]}" in f} == {f for f in after if f"date={days[1]}" in f}
