"""Tests that the CLI passes options to jobs and writes their results to the warehouse."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from bursar.catalog import JOBS
from bursar.cli import main
from bursar.plans.activity import top_customers_by_flow
from bursar.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, read_stored_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in JOBS)


def test_writes_result_table_for_job_without_output_tables(
    spark, messy_dir, warehouse, capsys
):
    options = ["--as-of=2025-03-01", "--k=2", "--show=4"]
    main(
        [
            "top_customers_by_flow",
            "--data",
            messy_dir,
            "--warehouse",
            warehouse,
            *options,
        ]
    )
    expected = collect_sorted_rows(
        top_customers_by_flow(spark, messy_dir, as_of=date(2025, 3, 1), k=2)
    )
    assert read_stored_rows(spark, warehouse) == {
        "top_customers_by_flow_result": expected
    }
    assert "flow_rank" in capsys.readouterr().out


def test_sql_command_resolves_tables_by_name(spark, messy_dir, capsys):
    main(["sql", "--data", messy_dir, "SELECT count(*) FROM bank_transactions"])
    assert "|1500 " in capsys.readouterr().out


def test_process_claims_applies_claim_ids_and_now_options(
    spark, messy_dir, messy_rows, warehouse
):
    selected_ids = sorted(claim[0] for claim in messy_rows["claims"])[-2:]
    options = ["--now", "2024-07-03T09:30:00", "--claim-ids", *map(str, selected_ids)]
    main(["process_claims", "--data", messy_dir, "--warehouse", warehouse, *options])
    resolutions = collect_sorted_rows(
        Warehouse(spark, warehouse).read("claims"), "claim_id", "resolution_date"
    )
    assert [
        claim_id
        for claim_id, resolved_at in resolutions
        if resolved_at == datetime(2024, 7, 3, 9, 30)
    ] == selected_ids
