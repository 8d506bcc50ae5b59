import json


from golden import EXPECTED, RESPONSES, RUN, write_tables
from pricetide.operators import accounts as acc
from pricetide.plans.snapshot import ingest_issues, price_snapshot
from pricetide.sources.tables import Tables


def _snapshot_rows(df):
    return sorted(
        (r.product_id, r.offer_id, r.price, r.old_price, r.vat, r.recommended_price, r.sales_percent,
         r.fbo_fulfillment_amount, r.equering_cost) for r in df.collect())


def test_golden_snapshot(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    df = price_snapshot(spark, tmp_dir, RUN, "all")
    rows = df.collect()
    assert {(r.account_id, r.api_id, r.shop_id, r.date) for r in rows} == {(1, "501", 2, RUN)}
    assert _snapshot_rows(df) == sorted(EXPECTED)


def test_golden_issues(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    got = sorted(tuple(r) for r in ingest_issues(spark, tmp_dir, RUN, "all").collect())
    assert got == [(1, RUN, "failed_response", "offers", 2), (3, RUN, "empty_catalog", "mappings", None)]


def _chosen(spark, folder, selector):
    t = Tables(spark, folder)
    return sorted(r.account_id for r in acc.resolve_accounts(t.accounts, t.attributes, selector).collect())


def test_selectors(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    assert _chosen(spark, tmp_dir, "all") == [1, 3]
    assert _chosen(spark, tmp_dir, 20) == [2, 3]
    assert _chosen(spark, tmp_dir, [10, 30]) == [1]
    assert _chosen(spark, tmp_dir, 40) == []
    assert _chosen(spark, tmp_dir, []) == []
    assert _chosen(spark, tmp_dir, "ALL") == []


def test_unknown_vat_withholds_account(spark, tmp_dir):
    responses = [list(r) for r in RESPONSES]
    body = json.loads(json.dumps(responses[2][3]))
    body["result"]["offers"][3]["price"]["vat"] = 4
    responses[2][3] = body
    write_tables(spark, tmp_dir, responses=[tuple(r) for r in responses])
    assert price_snapshot(spark, tmp_dir, RUN, "all").count() == 0
    reasons = {r.reason for r in ingest_issues(spark, tmp_dir, RUN, "all").collect()}
    assert "unknown_vat" in reasons


def test_missing_mapping_withholds_account(spark, tmp_dir):
    responses = [list(r) for r in RESPONSES]
    body = json.loads(json.dumps(responses[1][3]))
    del body["result"]["offerMappingEntries"][1]["mapping"]
    responses[1][3] = body
    write_tables(spark, tmp_dir, responses=[tuple(r) for r in responses])
    assert price_snapshot(spark, tmp_dir, RUN, "all").count() == 0
    got = [r for r in ingest_issues(spark, tmp_dir, RUN, "all").collect() if r.reason == "invalid_catalog"]
    assert [(r.account_id, r.endpoint, r.seq) for r in got] == [(1, "mappings", 1)]


def test_failed_batch_only_adds_issue(spark, tmp_dir):
    extra = (1, "tariffs", 1, {"status": "ERROR", "errors": ["x"]}, 500)
    write_tables(spark, tmp_dir, responses=RESPONSES + [extra])
    assert _snapshot_rows(price_snapshot(spark, tmp_dir, RUN, "all")) == sorted(EXPECTED)
    assert ingest_issues(spark, tmp_dir, RUN, "all").count() == 3


def test_repeated_attribute_and_missing_token(spark, tmp_dir):
    from golden import ATTRIBUTES
    attrs = [a for a in ATTRIBUTES if a != (3, 3, "tok-3")] + [(1, 5, "499")]
    write_tables(spark, tmp_dir, attributes=attrs)
    t = Tables(spark, tmp_dir)
    got = acc.resolve_accounts(t.accounts, t.attributes, "all").collect()
    assert [(r.account_id, r.campaign_id) for r in got] == [(1, "501")]
    inc = acc.incomplete_credentials(t.accounts, t.attributes).collect()
    assert [(r.account_id, r.missing_token, r.missing_campaign) for r in inc] == [(3, True, False)]
    assert "tok" not in json.dumps([r.asDict() for r in got])


def test_copies_do_not_change_results(spark, tmp_dir):
    write_tables(spark, tmp_dir, responses=RESPONSES + RESPONSES[:4])
    assert _snapshot_rows(price_snapshot(spark, tmp_dir, RUN, "all")) == sorted(EXPECTED)


def test_shared_campaign_ids(spark, tmp_dir):
    from golden import ATTRIBUTES
    from pricetide import jobs
    attrs = [a for a in ATTRIBUTES if a != (3, 5, "503")] + [(3, 5, "501")]
    write_tables(spark, tmp_dir, attributes=attrs)
    got = [tuple(r) for r in jobs.shared_campaign_ids(spark, tmp_dir).collect()]
    assert got == [("501", 2, 1, 3)]


def test_serve_tenant_request_keeps_account_all_drops(spark, tmp_dir):
    import datetime as dt
    import os

    from pricetide import jobs, schemas
    write_tables(spark, tmp_dir)
    # made-up request bodies: tenant 20 (accounts 2 and 3), 'all' (accounts 1 and 3), one invalid
    arrived = dt.datetime(2023, 1, 31, 6, 0, 0)
    spark.createDataFrame([(1, arrived, '{"client_id": 20}'), (2, arrived, '{"client_id": "all"}'),
                           (3, arrived, '{"client_id": "ALL"}')], schemas.REFRESH_REQUESTS) \
        .write.parquet(os.path.join(tmp_dir, "refresh_requests.parquet"))
    out = os.path.join(tmp_dir, "served")
    got = {r.request_id: (r.run_date, r.accounts, r.products, r.issues)
           for r in jobs.serve_refresh_requests(spark, tmp_dir, out).collect()}
    assert got == {1: (RUN, 2, 0, 2), 2: (RUN, 2, 6, 2)}
    scope = sorted((r.request_id, r.account_id) for r in jobs.refresh_request_scope(spark, tmp_dir).collect())
    assert scope == [(1, 2), (1, 3), (2, 1), (2, 3)]
