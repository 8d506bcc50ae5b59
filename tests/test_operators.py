import datetime as dt
import json

from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.functions.columns import item_order, local_date
from pricetide.operators import responses as rs

DAY = dt.date(2026, 11, 25)
TS = dt.datetime(2026, 11, 25, 5, 0, 0)


def _resp(spark, rows):
    """rows: (account, endpoint, seq, http_status, body) with made-up bodies."""
    data = [(a, ep, s, st, b if isinstance(b, str) or b is None else json.dumps(b), DAY, TS, TS)
            for a, ep, s, st, b in rows]
    return spark.createDataFrame(data, schemas.RESPONSES)


def _page(tok=None, paging=True):
    res = {"offers": []}
    if paging:
        res["paging"] = {} if tok is None else {"nextPageToken": tok}
    return {"status": "OK", "result": res}


def test_response_causes(spark):
    df = _resp(spark, [
        (1, "offers", 0, 200, _page("t")),
        (1, "offers", 1, None, None),
        (1, "offers", 2, 502, "<html>bad gateway</html>"),
        (1, "offers", 3, 200, '{"status":"OK","result":{"offers":[{"marketSku":1'),
        (1, "offers", 4, 200, {"status": "ERROR", "errors": ["x"]}),
        (1, "offers", 5, 200, {"status": "OK"}),
        (1, "offers", 6, 200, '["not", "an", "object"]'),
        (1, "offers", 7, 200, {"status": None, "result": {}}),
    ])
    got = {r.seq: (r.cause, r.ok, r.status, r.next_page_token) for r in rs.response_status(df).collect()}
    assert got == {0: ("ok", True, "OK", "t"), 1: ("transport", False, None, None),
                   2: ("http_error", False, None, None), 3: ("bad_body", False, None, None),
                   4: ("error_status", False, "ERROR", None), 5: ("bad_body", False, "OK", None),
                   6: ("bad_body", False, None, None), 7: ("ok", True, None, None)}


def test_feed_pages_bounds(spark):
    df = _resp(spark, [
        # account 1: pages 0,1 then a gap at 2: pages 0 and 1 count
        (1, "offers", 0, 200, _page("a")), (1, "offers", 1, 200, _page("b")), (1, "offers", 3, 200, _page()),
        # account 2: page 1 failed, page 2 ignored
        (2, "offers", 0, 200, _page("a")), (2, "offers", 1, 500, None), (2, "offers", 2, 200, _page()),
        # account 3: page 1 has an empty token: the feed ends there
        (3, "offers", 0, 200, _page("a")), (3, "offers", 1, 200, _page("")), (3, "offers", 2, 200, _page()),
        # account 4: no paging object ends the feed at page 0
        (4, "mappings", 0, 200, _page(paging=False)), (4, "mappings", 1, 200, _page()),
        # account 5: page 0 missing; batches count whatever their seq
        (5, "offers", 1, 200, _page()), (5, "tariffs", 3, 200, {"status": "OK", "result": {"shopSkus": []}}),
        (5, "tariffs", 4, 420, {"status": "ERROR", "errors": []}), (5, "stocks", 0, 200, _page()),
        # copies count once
        (6, "offers", 0, 200, _page()), (6, "offers", 0, 200, _page()),
    ])
    st = rs.response_status(df)
    got = sorted((r.account_id, r.endpoint, r.seq) for r in rs.feed_pages(st).collect())
    assert got == [(1, "offers", 0), (1, "offers", 1), (2, "offers", 0), (3, "offers", 0), (3, "offers", 1),
                   (4, "mappings", 0), (5, "tariffs", 3), (6, "offers", 0)]
    breaks = {(r.account_id, r.endpoint): (r.break_seq, r.cause, r.counted, r.ignored)
              for r in rs.page_chain_breaks(st).collect()}
    assert breaks == {(1, "offers"): (2, "missing", 2, 1), (2, "offers"): (1, "failed", 1, 1),
                      (5, "offers"): (0, "missing", 0, 1)}


def test_run_date_boundaries(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select to_timestamp('2026-11-24T20:59:59Z') t union all select to_timestamp('2026-11-24T21:00:00Z')")
        assert [r[0] for r in df.select(local_date(F.col("t"))).orderBy(1).collect()] == \
            [dt.date(2026, 11, 24), dt.date(2026, 11, 25)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _catalog(spark, n, accounts=1):
    """Made-up catalogue of n products per account, 100 entries per page, first entry order."""
    df = spark.range(n * accounts).select(
        (F.col("id") % accounts).alias("account_id"), F.lit(DAY).alias("run_date"),
        (F.col("id") / accounts).cast("long").alias("i"))
    return df.select("account_id", "run_date", (F.col("i") + 1000).alias("product_id"),
                     F.concat(F.lit("S"), F.col("i")).alias("offer_id"),
                     item_order(F.floor(F.col("i") / 100), F.col("i") % 100).alias("first_ord"), "i")
