"""What written tables hold after inputs change, and limits that must not exist."""

import datetime as dt

from pyspark.sql import functions as F

from golden import ATTRIBUTES, FETCHED, RESPONSES, RUN, write_tables
from pricetide import jobs, schemas
from pricetide.functions.columns import item_order, order_pos, order_seq, selector_scope
from pricetide.operators.responses import successful_responses
from pricetide.sources.sinks import read_issues, read_price_table


def test_only_whole_json_objects_succeed(spark):
    page = '{"status":"OK","result":{"paging":{"nextPageToken":%s}}}'
    bodies = [page % '"t"', page % "12", page % '"t"' + " tail", page % '"t"' + page % '"t"',
              (page % '"t"').replace('"', "'"), "  " + page % '""' + "\n"]
    rows = [(1, "offers", i, 200, b, RUN, FETCHED, FETCHED) for i, b in enumerate(bodies)]
    found = successful_responses(spark.createDataFrame(rows, schemas.RESPONSES)).orderBy("seq").collect()
    assert [r.ok for r in found] == [True, True, False, False, False, True]
    assert [r.next_page_token for r in found] == ["t", None, None, None, None, None]


def test_order_key_has_no_limit(spark):
    big = 2 ** 31 - 1
    key = spark.createDataFrame([(big, big, big)], "a int, b int, c int").select(
        item_order(F.col("a"), F.col("b"), F.col("c")).alias("o"))
    assert tuple(key.select(order_seq(F.col("o")), order_pos(F.col("o"))).first()) == (big, big)


def test_rerun_replaces_exactly_its_accounts(spark, tmp_dir):
    # Accounts 1 and 3 share a campaign id; account 3 sells one product.
    shared = [(a, k, "501" if (a, k) == (3, 5) else v) for a, k, v in ATTRIBUTES]
    catalog = {"status": "OK", "result": {"paging": {}, "offerMappingEntries": [
        {"offer": {"shopSku": "S"}, "mapping": {"marketSku": 7}}]}}
    responses = [r for r in RESPONSES if r[0] == 1] + [(3, "mappings", 0, catalog)]
    base, out = write_tables(spark, f"{tmp_dir}/in", attributes=shared, responses=responses), f"{tmp_dir}/out"
    assert jobs.refresh_prices(spark, base, "all", RUN, out).count() == 7
    assert jobs.refresh_prices(spark, base, 10, RUN, out).count() == 6
    assert read_price_table(spark, f"{out}/price_table").count() == 7

    # An entry without a product withholds account 1; its failed page is the only issue left, then none.
    broken = {"status": "OK", "result": {"paging": {}, "offerMappingEntries": [{"offer": {"shopSku": "S"}}]}}
    base = write_tables(spark, f"{tmp_dir}/in2", attributes=shared,
                        responses=[(1, "mappings", 0, broken), (3, "mappings", 0, catalog)])
    assert jobs.refresh_prices(spark, base, 10, RUN, out).count() == 0
    assert [r.account_id for r in read_price_table(spark, f"{out}/price_table").collect()] == [3]
    issues = read_issues(spark, f"{out}/issues").where(F.col("scope") == selector_scope([10]))
    assert [r.reason for r in issues.collect()] == ["invalid_catalog"]
    base = write_tables(spark, f"{tmp_dir}/in3", attributes=shared, responses=[(1, "mappings", 0, catalog)])
    assert jobs.refresh_prices(spark, base, [10, *range(1000, 2000)], RUN, out).count() == 1
    jobs.refresh_prices(spark, base, 10, RUN, out)
    assert read_issues(spark, f"{out}/issues").where(F.col("scope") == selector_scope(10)).count() == 0


def test_stream_keeps_pages_that_land_late(spark, tmp_dir):
    rows = [(1, "offers", i, 200, "{}", RUN, FETCHED, FETCHED - dt.timedelta(days=60 * i)) for i in (0, 0, 1)]
    source, out = f"{tmp_dir}/in/responses.parquet", f"{tmp_dir}/out"
    for row in rows:  # one file each, so that copies meet across micro-batches too
        spark.createDataFrame([row], schemas.RESPONSES).write.mode("append").parquet(source)
    assert jobs.stream_dedupe_responses(spark, f"{tmp_dir}/in", out).count() == 2
    spark.createDataFrame(rows[:1], schemas.RESPONSES).write.mode("append").parquet(source)
    assert jobs.stream_dedupe_responses(spark, f"{tmp_dir}/in", out).count() == 2
