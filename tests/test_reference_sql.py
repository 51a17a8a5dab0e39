"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from sponsornet.plans import jobs
from sponsornet.plans.sql import reference_sql
from tests.compare import duckdb_for, same_rows, spark_rows, sql_rows

SQL = reference_sql()
ORDERED = {"sorted_activity", "preview_rows", "sale_type_counts"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    location = f"{data_dir}/{scale}"
    if not os.path.isdir(location):
        pytest.skip(f"no tables at {location}")
    df = getattr(jobs, name)(spark, location)
    got = spark_rows(df)
    want = sql_rows(duckdb_for(location), SQL[name])
    assert len(got) == len(want)
    assert same_rows(got, want, ordered=name in ORDERED)
