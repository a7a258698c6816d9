"""Tests that job outputs match expected schemas and rows computed by hand, independently of Spark or SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from bursar.catalog import JOBS
from tests.support import assert_rows, typed, write_tables
from tests.worked_cases import SCENARIOS, Case


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Return a completed future for each selected job's check. Small jobs are mostly idle, so they run concurrently."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }

    def check_job(name: str, data_dir: str, case: Case) -> None:
        result_df = JOBS[name](spark, data_dir)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(case.schema).simpleString()
        )
        dtypes = [dtype for _, dtype in result_df.dtypes]
        assert_rows(
            result_df.filter(case.where),
            [tuple(map(typed, row, dtypes)) for row in case.rows],
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        data_dirs = [
            write_tables(tmp_path_factory.mktemp("worked"), **scenario.tables)
            for scenario in SCENARIOS
        ]
        return {
            name: pool.submit(check_job, name, data_dir, case)
            for scenario, data_dir in zip(SCENARIOS, data_dirs)
            for name, case in scenario.cases.items()
            if name in selected_jobs
        }


@pytest.mark.parametrize(
    "name", [name for scenario in SCENARIOS for name in scenario.cases]
)
def test_job_matches_hand_computed_result(outcomes, name):
    outcomes[name].result()
