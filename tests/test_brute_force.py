import datetime as dt

import pytest

import brute_force as bf
from conftest import data_dir
from pricetide.plans.snapshot import ingest_issues, price_snapshot

NUMS = ["price", "old_price", "vat", "recommended_price", "sales_percent", "fbo_fulfillment_amount", "equering_cost"]


def _compare_rows(spark_rows, model_rows):
    got = {(r["account_id"], r["product_id"]): r for r in (x.asDict() for x in spark_rows)}
    want = {(r["account_id"], r["product_id"]): r for r in model_rows}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g["offer_id"] == w["offer_id"], k
        assert g["api_id"] == w["api_id"] and g["shop_id"] == 2 and g["date"] == w["date"]
        for c in NUMS:
            assert bf.same_number(g[c], w[c]), (k, c, g[c], w[c])


@pytest.mark.parametrize("folder,day", [
    ("odd", dt.date(2026, 11, 25)), ("odd", dt.date(2026, 11, 27)),
    ("sf0.01", dt.date(2026, 11, 25)), ("sf0.001", dt.date(2026, 11, 23)),
    ("sf0.1", dt.date(2026, 11, 23)), ("sf0.1", dt.date(2026, 11, 28)),
])
def test_snapshot_matches_model(spark, folder, day):
    base = f"{data_dir()}/{folder}"
    rows, issues = bf.snapshot(base, day)
    _compare_rows(price_snapshot(spark, base, day).collect(), rows)
    got = sorted(tuple(r) for r in ingest_issues(spark, base, day).collect())
    assert sorted(got, key=str) == sorted(issues, key=str)


@pytest.mark.parametrize("selector", [77, [100, 101], [], "all"])
def test_selector_snapshot_matches_model(spark, selector):
    base = f"{data_dir()}/odd"
    day = dt.date(2026, 11, 25)
    rows, _ = bf.snapshot(base, day, selector)
    _compare_rows(price_snapshot(spark, base, day, selector).collect(), rows)
