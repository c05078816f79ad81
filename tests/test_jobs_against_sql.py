"""Check that every job with a reference SQL query returns exactly the result of that query."""

from importlib import resources

import pytest

from mailframe import plans
from tests.support import assert_rows_equal, query_duckdb

STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in (resources.files(plans) / "sql").iterdir()
}


def check(spark, data_dir, job_name):
    result_df = plans.all_jobs()[job_name](spark, data_dir)
    expected = query_duckdb(data_dir, STATEMENTS[job_name])
    assert_rows_equal(result_df, expected)
    assert all(list(row) == result_df.columns for row in expected[:1])
    return expected


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name):
    assert check(spark, data_dir, name), "the archive gives this job nothing to find"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_empty_input(spark, empty_dir, name):
    check(spark, empty_dir, name)
