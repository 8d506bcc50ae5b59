import pytest

import sql_compare as sc
from conftest import data_dir
from pricetide import jobs, reference


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_job_matches_reference_sql(spark, folder, name):
    base = f"{data_dir()}/{folder}"
    cols, want = sc.duck_rows(base, reference.reference_sql(name))
    df = getattr(jobs, name)(spark, base)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = sc.spark_rows(df)
    assert len(got) == len(want)
    assert sc.same_rows(got, want)
