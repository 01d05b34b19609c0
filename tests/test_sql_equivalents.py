"""Tests that each job with a SQL equivalent matches that query's result in DuckDB."""

import pytest

from nutriweave.jobs import discover_jobs
from nutriweave.sql_equivalents import load_equivalent_sql
from tests.support.tables import assert_same_table, run_sql

JOBS = [job for job in discover_jobs().values() if load_equivalent_sql(job)]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(result, job, data, data_dirs):
    assert_same_table(result, run_sql(data_dirs[data], load_equivalent_sql(job)))
