"""Test each job that has reference SQL against that query on the sample, edge-case and empty datasets."""

from __future__ import annotations

import pytest

from clipyard.cli import get_jobs
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("data_dir", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, data_dir):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_reference_sql(JOBS_WITH_SQL[name]),
    )
