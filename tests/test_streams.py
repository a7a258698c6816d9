"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bursar.plans.claim_processing import process_claims
from bursar.sources.extracts import read_table
from bursar.sources.warehouse import Warehouse
from bursar.streaming import claims, feed, ledger
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    collect_sorted_rows,
    read_stored_rows,
)

STREAMED_TABLES_BY_JOB = {
    ledger.stream_account_balances: ["bank_transactions"],
    ledger.stream_large_flow_alerts: ["bank_transactions"],
    ledger.stream_high_risk_watchlist: ["bank_transactions"],
    feed.stream_ledger_ingest: ["transaction_feed"],
    feed.stream_amount_alerts: ["transaction_feed"],
    feed.stream_activity_bursts: ["transaction_feed"],
    claims.process_claim_requests_stream: ["claim_requests"],
    claims.stream_request_payment_match: ["claim_requests", "payments"],
}


class LandingZone:
    """Input directory that simulates file arrivals for streaming jobs."""

    def __init__(self, root_dir: Path):
        self.folder = root_dir
        self.path = str(root_dir)

    def deliver(self, table_name: str, rows) -> Path:
        table_dir = self.folder / f"{table_name}.parquet"
        staging_file = self.folder / "draft"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table_name, rows), staging_file)
        return staging_file.rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(tmp_path):
    return LandingZone(tmp_path / "inbox")


def write_input_batches(
    landing_zone: LandingZone, tables: dict, streamed_tables: list[str]
) -> None:
    for name in INPUT_TABLES:
        rows = random.Random(4).sample(tables[name], len(tables[name]))
        num_batches = 3 if name in streamed_tables else 1
        for batch in range(num_batches):
            landing_zone.deliver(name, rows[batch::num_batches])


def test_file_with_old_timestamp_is_not_skipped(spark, inbox, warehouse):
    inbox.deliver("bank_transactions", [(1, 1, "Deposit", "5")])
    ledger.stream_account_balances(spark, inbox.path, warehouse=warehouse)
    os.utime(
        inbox.deliver("bank_transactions", [(2, 1, "Deposit", "2")]), (10**9, 10**9)
    )
    assert collect_sorted_rows(
        ledger.stream_account_balances(spark, inbox.path, warehouse=warehouse),
        "balance",
    ) == [(7,)]


def test_running_stream_processes_new_files_until_stopped(spark, inbox, warehouse):
    def wait_for_commits(min_commits: int) -> None:
        deadline = time.monotonic() + 120
        while Warehouse(spark, warehouse).commits < min_commits:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    inbox.deliver("bank_transactions", [(1, 1, "Deposit", "5")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ledger.stream_account_balances,
            spark,
            inbox.path,
            warehouse=warehouse,
            every="1 second",
        )
        try:
            wait_for_commits(1)
            inbox.deliver("bank_transactions", [(2, 1, "Withdrawal", "2")])
            wait_for_commits(2)
            spark.streams.active[0].processAllAvailable()
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
    assert collect_sorted_rows(future.result(), "balance") == [(3,)]


def test_reversal_retracts_alert_and_new_deposit_retriggers_it(spark, inbox, warehouse):
    inbox.deliver("bank_customers", [])
    inbox.deliver("bank_transactions", [(0, 1, "Withdrawal", "6000", "2024-01-01")])
    for tx_id, (deposit, expected) in enumerate(
        [("6000", [6000]), ("-1000", []), ("1", [5001])], start=1
    ):
        inbox.deliver(
            "bank_transactions", [(tx_id, 1, "Deposit", deposit, "2024-01-01")]
        )
        active_alerts_df = ledger.stream_large_flow_alerts(
            spark, inbox.path, warehouse=warehouse
        )
        assert [row.daily_deposits for row in active_alerts_df.collect()] == expected


def test_late_message_merges_two_bursts(spark, inbox, warehouse):
    times = ["09:00", "09:01", "09:30", "10:30", "11:00", "11:30", "12:00:00.000001"]
    inbox.deliver(
        "transaction_feed",
        [(i, f"2024-07-01T{event_time}", i, 1) for i, event_time in enumerate(times)],
    )
    assert collect_sorted_rows(
        feed.stream_activity_bursts(spark, inbox.path, warehouse=warehouse),
        "message_count",
    ) == [(3,), (3,)]
    inbox.deliver("transaction_feed", [(9, "2024-07-01T10:00", 9, 1)])
    assert collect_sorted_rows(
        feed.stream_activity_bursts(spark, inbox.path, warehouse=warehouse),
        "message_count",
    ) == [(7,)]


def test_bursts_extend_and_merge_across_day_boundaries(spark, inbox, warehouse):
    def process_batch(*half_hour_offsets: int) -> list[tuple]:
        messages = [
            (i, datetime(2024, 7, 1) + timedelta(minutes=30 * i), i, 1)
            for i in half_hour_offsets
        ]
        inbox.deliver("transaction_feed", messages)
        return collect_sorted_rows(
            feed.stream_activity_bursts(spark, inbox.path, warehouse=warehouse),
            "message_count",
        )

    assert process_batch(*range(40, 96), *range(97, 300)) == [(56,), (203,)]
    assert process_batch(96) == [(260,)]
    assert process_batch(300) == [(261,)]


SPARSE_KEYS = [i * (2**20 + 2**16) for i in range(8)]
HISTORY_ROWS_BY_JOB = {
    feed.stream_activity_bursts: [
        (key, datetime(2024, 7, day, 12), key, 1)
        for day, key in enumerate(SPARSE_KEYS, 1)
    ],
    ledger.stream_high_risk_watchlist: [
        (key, key, "Transfer", "5", date(2024, 7, day), "ES", key)
        for day, key in enumerate(SPARSE_KEYS, 1)
    ],
    claims.process_claim_requests_stream: [
        (key, key + 1, "2024-06-01") for key in SPARSE_KEYS
    ],
}


@pytest.mark.parametrize("job", HISTORY_ROWS_BY_JOB)
def test_single_row_batch_prunes_unaffected_history_partitions(
    spark, inbox, warehouse, monkeypatch, job
):
    claim_rows = [
        (key + offset, key, 1, "10", "2024-06-01")
        for key in SPARSE_KEYS
        for offset in (1, 2)
    ]
    tables = {
        "claims": claim_rows,
        STREAMED_TABLES_BY_JOB[job][0]: HISTORY_ROWS_BY_JOB[job],
    }
    for name in INPUT_TABLES:
        inbox.deliver(name, tables.get(name, []))
    job(spark, inbox.path, warehouse=warehouse)
    store = Warehouse(spark, warehouse)
    assert max(len(store.read(name).inputFiles()) for name in store.tables) == len(
        SPARSE_KEYS
    )

    original_scan = Warehouse._scan
    partitions_per_scan = []

    def scan_spy(self, schema, partition_dirs):
        if spark.streams.active:
            partitions_per_scan.append(len(partition_dirs))
        return original_scan(self, schema, partition_dirs)

    monkeypatch.setattr(Warehouse, "_scan", scan_spy)
    new_row = (
        (1, 2, "2024-06-02")
        if job is claims.process_claim_requests_stream
        else (1, *HISTORY_ROWS_BY_JOB[job][0][1:])
    )
    inbox.deliver(STREAMED_TABLES_BY_JOB[job][0], [new_row])
    job(spark, inbox.path, warehouse=warehouse)
    assert 1 <= max(partitions_per_scan) <= 2


def test_late_message_with_lower_id_replaces_ingested_row_but_not_original_row(
    spark, inbox, warehouse
):
    inbox.deliver("bank_customers", [(1,)])
    inbox.deliver("bank_transactions", [(100, 1, "Deposit", "1")])
    # The malformed amount is synthetic test data.
    for messages in (
        [(5, 200, "5"), (2, 200, "two")],
        [(3, 200, "3"), (7, 200, "7"), (1, 100, "9"), (2, 200, "two")],
    ):
        inbox.deliver(
            "transaction_feed",
            [
                (message_id, "2024-07-01", tx_id, 1, "Deposit", amount)
                for message_id, tx_id, amount in messages
            ],
        )
        feed.stream_ledger_ingest(spark, inbox.path, warehouse=warehouse)
    snapshot = read_stored_rows(spark, warehouse)
    assert [(row[0], row[3]) for row in snapshot["bank_transactions"]] == [
        (100, Decimal(1)),
        (200, Decimal(3)),
    ]
    assert [(row[0], row[5], row[-1]) for row in snapshot[feed.QUARANTINE.name]] == [
        (1, "9", "already_loaded"),
        (2, "two", "bad_amount"),
    ]


def test_streamed_claim_requests_match_batch_run(
    spark, inbox, messy_rows, tmp_path, warehouse
):
    write_input_batches(inbox, messy_rows, ["claim_requests"])
    claims.process_claim_requests_stream(
        spark, inbox.path, warehouse=warehouse, files_per_batch=2
    )
    requests_df = read_table(spark, inbox.path, "claim_requests")
    process_claims(
        spark, inbox.path, claim_ids=requests_df, warehouse=str(tmp_path / "batch")
    )
    output_tables = ("claims", "payments", "fraud_cases")
    assert read_stored_rows(spark, warehouse, *output_tables) == read_stored_rows(
        spark, str(tmp_path / "batch"), *output_tables
    )

    known_claim_ids = {claim[0] for claim in messy_rows["claims"]}
    unmatched_requests = [
        request
        for request in collect_sorted_rows(requests_df.distinct())
        if request[1] not in known_claim_ids
    ]
    assert read_stored_rows(spark, warehouse, claims.QUARANTINE.name) == {
        claims.QUARANTINE.name: unmatched_requests
    }
