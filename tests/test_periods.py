import datetime as dt
import json
from statistics import median

import pytest

from conftest import data_dir
from pricetide import jobs, schemas
from pricetide.plans import periods, reports

PRICES, FEES = ["price", "old_price", "vat"], ["sales_percent", "fbo_fulfillment_amount", "equering_cost"]


def day(n):
    return dt.date(2026, 11, n)


def history(spark, rows):
    """Price rows from (account, product, day, price, offer)."""
    return spark.createDataFrame([(a, p, offer, price, None, 0.2, None, None, None, None, str(a), 2, day(d))
                                  for a, p, d, price, offer in rows], schemas.PRICE_TABLE)


def test_suspicious_prices_equal_a_median_of_the_others(spark):
    listed = {1: [10, 10, 10, 100], 2: [10, 11, 12, 13, 1], 3: [5, 5, 5], 4: [0, 0, 0, 0, 3], 5: [7] * 6 + [1.3, 36.0],
              6: [1, 1, 9, 9, 50], 0: [1, 1, 1, 1, 99]}
    rows = [(a, p, 1, float(x), None) for p, prices in listed.items() for a, x in enumerate(prices)]
    want = set()
    for a, p, _, x, _ in rows:
        others = [y for b, q, _, y, _ in rows if q == p and b != a]
        m = median(others)
        if p and len(others) >= 3 and (x > 5 * m or 5 * x < m):
            want.add((a, p, len(others), m, "high" if x > 5 * m else "low"))
    got = reports.suspicious_prices(history(spark, [*rows, (99, 3, 1, None, None)]))
    assert {(r.account_id, r.product_id, r.peers, r.peer_median, r.direction) for r in got.collect()} == want
    assert len(want) >= 4


def period_rows(spark, path):
    return sorted(map(tuple, spark.read.schema(periods._PERIODS).parquet(path).select(
        "account_id", "product_id", "price", "valid_from", "valid_to", "snapshots", "ended").collect()), key=str)


def test_periods_grow_day_by_day_as_if_built_at_once(spark, tmp_dir):
    rows = [(1, 1, 1, 5.0, "a"), (1, 2, 1, None, None), (1, 1, 2, 5.0, "a"), (1, 2, 2, None, None),
            (2, 1, 1, 8.0, "x"),  # account 2 has no rows on day 2, which ends nothing
            (1, 1, 4, 6.0, "a"), (2, 1, 4, 8.0, "x"),  # product 2 of account 1 goes
            (1, 1, 5, 5.0, "a"), (1, 2, 5, None, None)]  # and returns
    table = history(spark, rows)
    periods.add_to_periods(table, f"{tmp_dir}/whole")
    for d in (1, 2, 4, 2, 5, 5):
        periods.add_to_periods(table.where(table.date == day(d)), f"{tmp_dir}/daily")
    found = period_rows(spark, f"{tmp_dir}/daily")
    assert found == period_rows(spark, f"{tmp_dir}/whole")
    assert found == sorted([
        (1, 1, 5.0, day(1), day(2), 2, day(4)), (1, 1, 6.0, day(4), day(4), 1, day(5)), (1, 1, 5.0, day(5), day(5), 1, periods.OPEN),
        (1, 2, None, day(1), day(2), 2, day(4)), (1, 2, None, day(5), day(5), 1, periods.OPEN),
        (2, 1, 8.0, day(1), day(4), 2, periods.OPEN)], key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_filled_prices_follow_the_requests_to_send_again(spark, folder):
    base = f"{data_dir()}/{folder}"
    shots, asked, withheld = {}, {}, {(r.account_id, r.run_date) for r in jobs.rejected_account_runs(spark, base).collect()}
    for r in jobs.backfill_price_history(spark, base).collect():
        shots.setdefault((r.account_id, r.date), {})[r.product_id] = r.asDict()
    for r in jobs.refetch_requests(spark, base).collect():
        body = json.loads(r.body) if r.body else {}
        items = [o["marketSku"] for o in body.get("offers", [])] + body.get("shopSkus", [])
        asked.setdefault((r.account_id, r.run_date, r.endpoint), []).extend(items)
    days = sorted(r[0] for r in spark.read.parquet(f"{base}/responses.parquet").select("run_date").distinct().collect())
    want = {}
    for account in {a for a, _ in shots}:
        before = {}
        for d in days:
            rows = {}
            for product, row in shots.get((account, d), {}).items():
                row, old = row | {"prices_from": d, "buybox_from": d, "fees_from": d}, before.get(product)
                lost = {"prices_from": row["vat"] is None and (account, d, "offers") in asked,
                        "buybox_from": product in asked.get((account, d, "suggestions"), ()),
                        "fees_from": row["offer_id"] in asked.get((account, d, "tariffs"), ())
                        and old and old["offer_id"] == row["offer_id"]}
                for since, columns in (("prices_from", PRICES), ("buybox_from", ["recommended_price"]), ("fees_from", FEES)):
                    if old and lost[since]:
                        row |= {c: old[c] for c in [*columns, since]}
                rows[product] = row
            if (account, d) in withheld or (account, d, "mappings") in asked:
                rows = {p: old | {"date": d} for p, old in before.items()} | rows
            want |= {(account, d, p): row for p, row in rows.items()}
            before = rows
    got = [r.asDict() for r in jobs.gap_filled_prices(spark, base).collect()]
    assert len(got) == len(want) > sum(map(len, shots.values()))
    assert all(want[r["account_id"], r["date"], r["product_id"]] == r for r in got)
    assert any(r["prices_from"] < r["date"] for r in got)
