import os

import pyarrow.parquet as pq

from conftest import data_dir
from pricetide import jobs

TABLES = {"account_list": "id", "account_service_data": "account_id", "responses": "account_id", "price_table": "account_id",
          "issues": "account_id"}


def test_no_file_keeps_rows_of_a_tenant_that_left(spark, tmp_dir):
    base = f"{data_dir()}/odd"
    accounts = pq.read_table(f"{base}/account_list.parquet").to_pylist()
    first = {r.table_name: (r.removed, r.kept) for r in jobs.offboard_tenant(spark, base, out_dir=tmp_dir).collect()}
    assert set(first) == set(TABLES) and all(removed and kept for removed, kept in first.values())
    again = {r.table_name: (r.removed, r.kept) for r in jobs.offboard_tenant(spark, base, out_dir=tmp_dir).collect()}
    assert again == {name: (0, kept) for name, (_, kept) in first.items()}
    other = next(a["client_id"] for a in accounts if a["client_id"] not in (None, 77))
    jobs.offboard_tenant(spark, base, other, tmp_dir)  # now from tables that exist
    gone = {a["id"] for a in accounts if a["client_id"] in (77, other)}
    for name, key in TABLES.items():
        files = [os.path.join(d, f) for d, _, files in os.walk(f"{tmp_dir}/{name}") for f in files if f.endswith(".parquet")]
        held = [v for f in files if key in pq.read_schema(f).names for v in pq.ParquetFile(f).read([key])[key].to_pylist()]
        assert held and not gone & set(held)
