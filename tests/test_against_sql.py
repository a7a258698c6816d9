"""Compare every job that has a reference SQL query with that query, on sample, messy and empty tables.

The messy tables run with large-scale settings to exercise the hot-key code paths.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bursar.catalog import JOBS, Job, plain_sql
from bursar.streaming.runner import STATE_SETTINGS
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql, sample_dir, settings

JOBS_WITH_SQL = [job for job in JOBS.values() if plain_sql(job)]


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark, messy_dir, empty_dir) -> dict[Job, Future]:
    """Return a completed comparison future per selected job. Small jobs mostly wait, so they run concurrently."""
    data_dir = {"sample": sample_dir("sf0.01"), "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_with_sql(job: Job) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, plain_sql(job))

    # Apply the state settings up front. Otherwise each stream sets and unsets them, which is not thread-safe.
    overrides = STATE_SETTINGS | (
        LARGE_SCALE_SETTINGS if request.param == "messy" else {}
    )
    with settings(spark, overrides), ThreadPoolExecutor(max_workers=8) as pool:
        # Submit in reverse order because the slow jobs (streaming and graph traversal) are last in the catalog.
        return {
            job: pool.submit(compare_with_sql, job)
            for job in reversed(JOBS_WITH_SQL)
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if job not in JOBS_WITH_SQL]
)
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
