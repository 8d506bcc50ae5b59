import math
from collections import defaultdict

from conftest import data_dir
from pricetide import jobs
from pricetide.plans.snapshot import price_history
from pricetide.sources.tables import Tables


def test_approx_quantiles_within_rank_tolerance(spark):
    base = f"{data_dir()}/sf0.1"
    prices = defaultdict(list)
    for r in price_history(spark, base).where("price is not null").select("account_id", "date", "price").collect():
        prices[(r.account_id, r.date)].append(r.price)
    got = jobs.approx_price_quantiles(spark, base).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = sorted(prices[(r.account_id, r.date)])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (r, q)


def test_approx_distinct_exact_when_small(spark):
    base = f"{data_dir()}/sf0.1"
    tenant = {r.id: r.client_id for r in Tables(spark, base).accounts.collect()}
    exact = defaultdict(set)
    for r in price_history(spark, base).select("account_id", "date", "product_id").collect():
        exact[(tenant.get(r.account_id), r.date)].add(r.product_id)
    got = {(r.tenant_id, r.date): r.approx_products for r in jobs.approx_distinct_products_by_tenant(spark, base).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
