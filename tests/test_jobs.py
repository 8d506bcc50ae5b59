import datetime as dt
import json
import os

from conftest import data_dir
from golden import RUN, write_tables
from pricetide import jobs
from pricetide.functions.columns import selector_scope
from pricetide.plans.snapshot import price_history
from pricetide.sources.sinks import read_issues, read_price_table

ODD = "odd"


def _base(name):
    return f"{data_dir()}/{name}"


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_refresh_is_idempotent_and_scoped(spark, tmp_dir):
    base = _base(ODD)
    out = os.path.join(tmp_dir, "out")
    day = dt.date(2026, 11, 25)
    first = _rows(jobs.refresh_prices(spark, base, "all", day, out))
    table1 = _rows(read_price_table(spark, f"{out}/price_table"))
    assert first == _rows(jobs.price_snapshot(spark, base, day))
    again = _rows(jobs.refresh_prices(spark, base, "all", day, out))
    assert again == first and _rows(read_price_table(spark, f"{out}/price_table")) == table1
    tenant = _rows(jobs.refresh_prices(spark, base, 77, day, out))
    assert set(tenant) <= set(table1) or tenant == _rows(jobs.price_snapshot(spark, base, day, 77))
    assert _rows(read_price_table(spark, f"{out}/price_table")) == sorted(set(table1) | set(tenant), key=_key)
    scopes = {r.scope for r in read_issues(spark, f"{out}/issues").collect()}
    assert scopes <= {"all", selector_scope(77)}
    for f in os.listdir(f"{out}/price_table"):
        assert f.startswith("date=") or f.startswith("_") or f.startswith(".")


def test_tokens_never_written(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    jobs.refresh_prices(spark, _base(ODD), "all", dt.date(2026, 11, 25), out).count()
    for root, _, files in os.walk(out):
        for f in files:
            if f.endswith(".parquet"):
                text = open(os.path.join(root, f), "rb").read()
                assert b"tkn1." not in text


def test_backfill_restart_gives_same_table(spark, tmp_dir):
    base = _base(ODD)
    fresh = _rows(jobs.backfill_price_history(spark, base, os.path.join(tmp_dir, "a")))
    assert fresh == _rows(price_history(spark, base))
    resumed_dir = os.path.join(tmp_dir, "b")
    jobs.backfill_price_history(spark, base, resumed_dir, dates=["2026-11-23", "2026-11-24"], dates_per_job=1)
    resumed = _rows(jobs.backfill_price_history(spark, base, resumed_dir, dates_per_job=3))
    assert resumed == fresh
    assert _rows(jobs.backfill_price_history(spark, base, resumed_dir)) == fresh


def test_export_json_round_trip(spark, tmp_dir):
    base = _base(ODD)
    day = dt.date(2026, 11, 25)
    recs = jobs.export_price_json(spark, base, day, os.path.join(tmp_dir, "x")).collect()
    snap = {(r.account_id, r.product_id): r.asDict() for r in jobs.price_snapshot(spark, base, day).collect()}
    assert len(recs) == len(snap)
    for r in recs:
        obj = json.loads(r.record)
        want = {k: (v.isoformat() if isinstance(v, dt.date) else v)
                for k, v in snap[(r.account_id, r.product_id)].items() if v is not None and k != "account_id"}
        assert obj == want
    lines = []
    for root, _, files in os.walk(os.path.join(tmp_dir, "x", "records")):
        lines += [ln for f in files if f.startswith("part-") for ln in open(os.path.join(root, f))]
    assert len(lines) == len(recs)


def test_streams_match_batch(spark, tmp_dir):
    base = _base(ODD)
    hist = _rows(price_history(spark, base))
    assert _rows(jobs.stream_price_snapshots(spark, base, os.path.join(tmp_dir, "s"))) == hist
    assert _rows(jobs.stream_dedupe_responses(spark, base, os.path.join(tmp_dir, "d"))) == \
        _rows(jobs.dedupe_landed_responses(spark, base, os.path.join(tmp_dir, "d2")))
    health = jobs.stream_feed_health(spark, base, os.path.join(tmp_dir, "h")).collect()
    batch = jobs.feed_health(spark, base).collect()
    assert sum(r.landed for r in health) == sum(r.landed for r in batch)
    assert sum(r.repeats for r in health) == sum(r.landed - r.distinct for r in batch)
    stream_issues = _rows(jobs.stream_ingest_issues(spark, base, os.path.join(tmp_dir, "i")))
    days = sorted({r[5] for r in spark.read.parquet(f"{base}/responses.parquet").select(
        "account_id", "endpoint", "seq", "http_status", "body", "run_date").collect()})
    batch_issues = sorted((t for d in days for t in _rows(jobs.ingest_issues(spark, base, d))), key=_key)
    assert stream_issues == batch_issues


def test_serve_requests_counts(spark, tmp_dir):
    base = _base(ODD)
    served = {r.request_id: r for r in jobs.serve_refresh_requests(spark, base, os.path.join(tmp_dir, "r")).collect()}
    valid = {r.request_id for r in jobs.validate_refresh_requests(spark, base).collect() if r.valid}
    assert set(served) == valid
    scope = jobs.refresh_request_scope(spark, base).groupBy("request_id").count().collect()
    for r in scope:
        assert served[r.request_id].accounts == r["count"]
    assert os.path.isdir(os.path.join(tmp_dir, "r", "quarantine"))


def test_plans_have_no_python_udf_or_cartesian(spark):
    base = _base("sf0.001")
    for name in ["price_snapshot", "ingest_issues", "catalog_chunks", "tenant_daily_summary",
                 "validate_refresh_requests", "feed_pages", "missing_runs"]:
        df = getattr(jobs, name)(spark, base)
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_golden_write_scoped(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    out = os.path.join(tmp_dir, "out")
    rows = jobs.refresh_prices(spark, tmp_dir, "all", RUN, out).collect()
    assert {r.api_id for r in rows} == {"501"}
    assert [p for p in os.listdir(f"{out}/price_table/date={RUN.isoformat()}") if p.startswith("api_id")] == \
        ["api_id=501"]
