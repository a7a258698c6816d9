"""Tests for the warehouse tables that bank jobs write, including idempotent reruns and failure recovery."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bursar.catalog import JOBS, plain_sql
from bursar.operators import balances, loading
from bursar.plans import activity, audits, loads, risk
from bursar.plans.balances import (
    account_balance_upsert,
    daily_balance_restatement,
    daily_balance_table_refresh,
    daily_closing_balance,
    ledger_archive,
    monthly_statements,
)
from bursar.sources.extracts import read_table
from bursar.sources.schemas import BANK_TABLES, CLAIM_TABLES, TABLES
from bursar.sources.warehouse import Run, Warehouse
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


def test_bank_load_writes_typed_consistent_tables_and_is_idempotent(
    spark, messy_dir, warehouse
):
    report = {
        row.table_name: row
        for row in loads.bank_tables_load(
            spark, messy_dir, warehouse=warehouse
        ).collect()
    }
    store = Warehouse(spark, warehouse)
    for name in BANK_TABLES:
        loaded_rows = collect_sorted_rows(store.read(name))
        assert store.read(name).dtypes == list(TABLES[name].columns.items())
        assert len(loaded_rows) == report[name].rows_loaded and not any(
            "" in row for row in loaded_rows
        )
        expected_reasons = [("no_parent",)] * report[name].no_parent + [
            ("too_long",)
        ] * report[name].too_long
        assert (
            collect_sorted_rows(store.read(f"{name}_quarantine"), "rejected_for")
            == expected_reasons
        )

    assert sorted(
        loads.bank_tables_load(spark, messy_dir, warehouse=warehouse).collect()
    ) == sorted(report.values())
    assert Warehouse(spark, warehouse).commits == store.commits
    assert (
        activity.customer_activity_report(spark, warehouse).count()
        == report["bank_customers"].rows_loaded
    )
    assert (
        dict(account_balance_upsert(spark, warehouse, warehouse=warehouse).dtypes)[
            "balance"
        ]
        == "decimal(22,2)"
    )


def test_claim_load_resumes_after_interruption(
    spark, messy_dir, warehouse, monkeypatch
):
    original_replace = Run.replace

    def fail_on_payments(run, table_name, df):
        if table_name == "payments":
            raise InterruptedError
        return original_replace(run, table_name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Run, "replace", fail_on_payments)
        loads.claim_tables_load(spark, messy_dir, warehouse=warehouse)
    assert Warehouse(spark, warehouse).tables == []

    report_df = loads.claim_tables_load(spark, messy_dir, warehouse=warehouse)
    assert_matches_sql(report_df, messy_dir, plain_sql(loads.claim_tables_load))
    store = Warehouse(spark, warehouse)
    assert all(
        len(store.folder.entries(name)) == 1 for name in store.tables
    ), "a table was written twice"
    for name in CLAIM_TABLES:
        combined_df = store.read(name).union(
            store.read(f"{name}_quarantine").drop("rejected_for")
        )
        assert collect_sorted_rows(combined_df) == collect_sorted_rows(
            read_table(spark, messy_dir, name)
        )


@pytest.mark.parametrize(
    ("load", "name"),
    [(loads.bank_tables_load, "bank_customers"), (loads.claim_tables_load, "claims")],
)
def test_reverting_to_earlier_extract_reloads_it(
    spark, tmp_path, warehouse, load, name
):
    first_dir, second_dir = (
        write_tables(tmp_path / str(size), **{name: [(1,), (2,)][:size]})
        for size in (1, 2)
    )
    for data_dir, size in ((first_dir, 1), (second_dir, 2), (first_dir, 1)):
        loaded_counts = dict(
            collect_sorted_rows(
                load(spark, data_dir, warehouse=warehouse), "table_name", "rows_loaded"
            )
        )
        assert (
            loaded_counts[name]
            == Warehouse(spark, warehouse).read(name).count()
            == size
        )


@pytest.mark.parametrize("keys", [(1, 1), (1, None)])
def test_load_fails_on_duplicate_or_null_primary_key(spark, tmp_path, warehouse, keys):
    data_dir = write_tables(tmp_path / "data", claims=[(key,) for key in keys])
    with pytest.raises(loading.KeyViolationError, match="claims has"):
        loads.claim_tables_load(spark, data_dir, warehouse=warehouse)
    assert Warehouse(spark, warehouse).tables == []


def test_feed_load_appends_valid_rows_and_quarantines_rejects_idempotently(
    spark, messy_dir, messy_rows, warehouse
):
    outcomes = collect_sorted_rows(
        loads.transaction_feed_load(spark, messy_dir, warehouse=warehouse)
    )
    snapshot = read_stored_rows(spark, warehouse)
    loaded = {
        message_id: (tx_id, amount, day)
        for message_id, tx_id, outcome, amount, day in outcomes
        if outcome == "loaded"
    }
    existing_ids = {row[0] for row in messy_rows["bank_transactions"]}
    ledger_rows = snapshot["bank_transactions"]
    assert (
        len({row[0] for row in ledger_rows})
        == len(ledger_rows)
        == len(existing_ids) + len(loaded)
    )
    assert {
        (row[0], row[3], row[4]) for row in ledger_rows if row[0] not in existing_ids
    } == set(loaded.values())
    feed_rows = collect_sorted_rows(
        read_table(spark, messy_dir, "transaction_feed").distinct()
    )
    assert [row[:-1] for row in snapshot[loads.FEED_QUARANTINE]] == [
        row for row in feed_rows if row[0] not in loaded
    ]

    assert (
        collect_sorted_rows(
            loads.transaction_feed_load(spark, messy_dir, warehouse=warehouse)
        )
        == outcomes
    )
    assert read_stored_rows(spark, warehouse) == snapshot


def test_incremental_balance_upsert_matches_single_run_and_is_idempotent(
    spark, messy_dir, warehouse
):
    columns = ("customer_id", "balance")
    expected = collect_sorted_rows(account_balance_upsert(spark, messy_dir), *columns)
    account_balance_upsert(
        spark, messy_dir, as_of=date(2024, 3, 5), warehouse=warehouse
    )
    assert (
        collect_sorted_rows(
            account_balance_upsert(spark, messy_dir, warehouse=warehouse), *columns
        )
        == expected
    )
    rerun_df = account_balance_upsert(spark, messy_dir, warehouse=warehouse)
    assert (
        collect_sorted_rows(rerun_df.filter("merge_action = 'unchanged'"), *columns)
        == expected
    )


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, messy_dir, warehouse
):
    changes = collect_sorted_rows(
        daily_balance_restatement(spark, messy_dir, warehouse=warehouse)
    )
    additions_df = Warehouse(spark, warehouse).read("daily_closing_balance_additions")
    rebuilt_rows = collect_sorted_rows(
        balances.daily_closing_balance(
            read_table(spark, messy_dir, "bank_transactions").union(additions_df)
        )
    )
    assert daily_balance_restatement(spark, messy_dir, warehouse=warehouse).isEmpty()
    assert (
        collect_sorted_rows(Warehouse(spark, warehouse).read("daily_closing_balance"))
        == rebuilt_rows
    )

    daily_closing_balance(spark, messy_dir, warehouse=warehouse)
    assert (
        collect_sorted_rows(
            daily_balance_restatement(spark, messy_dir, warehouse=warehouse)
        )
        == changes
    )


def test_daily_balance_record_ids_are_stable_across_ledger_changes(
    spark, tmp_path, warehouse
):
    def refresh_balances(dir_name: str, *deposits: tuple[str, int]) -> list[tuple]:
        ledger_rows = [
            (i, 1, "Deposit", amount, date(2024, 1, day))
            for i, (amount, day) in enumerate(deposits)
        ]
        data_dir = write_tables(
            tmp_path / dir_name, bank_customers=[(1,)], bank_transactions=ledger_rows
        )
        stored_df = daily_balance_table_refresh(spark, data_dir, warehouse=warehouse)
        return [
            (record_id, balance, day.day)
            for record_id, _, balance, day in collect_sorted_rows(stored_df)
        ]

    assert refresh_balances("first", ("5", 2), ("6", 3)) == [(1, 5, 2), (2, 11, 3)]
    for dir_name in ("changed", "again"):
        assert refresh_balances(dir_name, ("1", 1), ("6", 3), ("9999999993", 4)) == [
            (2, 7, 3),
            (3, 1, 1),
        ]
    overflow_df = Warehouse(spark, warehouse).read("daily_balance_overflow")
    assert collect_sorted_rows(overflow_df) == [(1, Decimal(10**10), date(2024, 1, 4))]


def test_incremental_archive_with_late_rows_matches_single_run(
    spark, tmp_path, messy_dir, messy_rows, warehouse
):
    as_of = date(2025, 5, 1)
    single_run_dir = str(tmp_path / "once")
    partial_extract_dir = write_tables(
        tmp_path / "half", bank_transactions=messy_rows["bank_transactions"][::2]
    )
    ledger_archive(
        spark, partial_extract_dir, as_of=date(2025, 3, 15), warehouse=warehouse
    )
    for warehouse_dir in (warehouse, warehouse, single_run_dir):
        ledger_archive(spark, messy_dir, as_of=as_of, warehouse=warehouse_dir)
    assert read_stored_rows(spark, warehouse) == read_stored_rows(spark, single_run_dir)
    store = Warehouse(spark, warehouse)
    combined_df = store.read("ledger_archive").union(store.read("ledger_live"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_table(spark, messy_dir, "bank_transactions")
    )


def test_failed_period_close_publishes_no_report_and_completes_on_rerun(
    spark, messy_dir, warehouse, monkeypatch
):
    def fail(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "fraud_risk_report", fail)
        loads.bank_period_close(spark, messy_dir, warehouse=warehouse)
    assert "customer_activity_report" not in Warehouse(spark, warehouse).tables
    result_df = loads.bank_period_close(spark, messy_dir, warehouse=warehouse)
    assert_matches_sql(result_df, messy_dir, plain_sql(loads.bank_period_close))


@pytest.mark.parametrize(
    "name", ["fraud_risk_report", "daily_balance_restatement", "process_pending_claims"]
)
def test_publishing_job_cleans_up_its_scratch_files(spark, messy_dir, warehouse, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    result_df = JOBS[name](spark, messy_dir, warehouse=warehouse)
    assert set(checkpoint_dir.iterdir()) == entries_before and result_df.count()


def test_summary_refresh_overwrites_one_date_partition_and_keeps_ids_unique(
    spark, messy_dir, warehouse
):
    for as_of in (date(2024, 7, 1), date(2024, 6, 1)):
        summaries_df = activity.summary_tables_refresh(
            spark, messy_dir, as_of=as_of, warehouse=warehouse
        )
    snapshot = read_stored_rows(spark, warehouse)
    activity.summary_tables_refresh(spark, messy_dir, warehouse=warehouse)
    assert read_stored_rows(spark, warehouse) == snapshot

    store = Warehouse(spark, warehouse)
    for name, columns in {
        "transaction_stats": ("customer_id", "total_transactions", "total_amount"),
        "transaction_summary": ("customer_id", "total_deposits", "total_withdrawals"),
    }.items():
        assert store.read(name).dtypes == list(TABLES[name].columns.items())
        assert len({row[0] for row in snapshot[name]}) == len(snapshot[name])
        assert collect_sorted_rows(
            store.read_partitions(name, as_of), *columns
        ) == collect_sorted_rows(summaries_df.filter("fits"), *columns)
    assert (
        collect_sorted_rows(store.read_partitions("summary_overflow", as_of))
        == collect_sorted_rows(summaries_df.filter("NOT fits"))
        != []
    )


def test_monthly_statements_support_single_partition_read_and_overwrite(
    spark, messy_dir, empty_dir, warehouse
):
    march = date(2024, 3, 1)
    statements_df = monthly_statements(spark, messy_dir, warehouse=warehouse)
    march_df = Warehouse(spark, warehouse).read_partitions("monthly_statements", march)
    assert collect_sorted_rows(march_df) == collect_sorted_rows(
        statements_df.filter(F.col("month_start") == march)
    )
    assert all(str(march) in file for file in march_df.inputFiles())

    monthly_statements(
        spark, empty_dir, as_of=date(2024, 4, 1), months=1, warehouse=warehouse
    )
    other_months = collect_sorted_rows(
        statements_df.filter(F.col("month_start") != march)
    )
    assert read_stored_rows(spark, warehouse) == {"monthly_statements": other_months}


def test_fraud_report_preserves_sort_order_on_write(spark, messy_dir, warehouse):
    report_df = risk.fraud_risk_report(spark, messy_dir, warehouse=warehouse)
    files = sorted(Warehouse(spark, warehouse).read("fraud_risk_report").inputFiles())
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert written_rows == [row.asDict() for row in report_df.collect()]


def test_column_length_limits_count_code_points(spark, tmp_path):
    customers = [(1, "𝒙" * 100), (2, "é" * 51)]
    violations_df = audits.column_limit_violations(
        spark, write_tables(tmp_path, bank_customers=customers)
    )
    assert collect_sorted_rows(violations_df) == [
        ("bank_customers", "full_name", 2, 102, 100)
    ]
