"""Tests that corpus jobs with an equivalent SQL query match its result in DuckDB."""

import pytest

from haulsight.catalog import discover_jobs, get_sql_queries
from haulsight.llm import jobs
from tests.comparing import assert_matches_sql

JOBS = discover_jobs(jobs)
SQL = get_sql_queries(JOBS)


@pytest.mark.parametrize("name", SQL)
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(JOBS[name](spark, medium_dir), SQL[name], medium_dir)
