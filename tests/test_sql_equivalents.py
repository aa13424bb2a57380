"""Compare each job that has an equivalent SQL query with the result of running that query in DuckDB."""

import pytest

from fairfold.jobs import JOBS, get_equivalent_sql
from tests.support import assert_same_rows

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
SIZE_DEPENDENT_JOBS = [
    "budget_table",
    "branch_budget_lift",
    "pr_curve",
    "logged_model_selection",
    "split_summary",
    "describe_columns",
]


def assert_matches_sql(spark, duck, data_dir, job_name):
    result = JOBS[job_name](spark, data_dir)
    expected = duck.sql(get_equivalent_sql(JOBS[job_name]))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, duck, data_dir, name):
    assert_matches_sql(spark, duck, data_dir, name)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_table_plan_matches_equivalent_sql(spark, duck, data_dir, name):
    assert_matches_sql(spark, duck, data_dir, name)
