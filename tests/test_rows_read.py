"""How often the jobs that store tables go through their rows, and that odd rows survive the shortcuts."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from bursar.catalog import plain_sql
from bursar.operators.activity import customer_activity_report
from bursar.operators.balances import daily_closing_balance
from bursar.operators.risk import fraud_risk_report
from bursar.operators.stored_balances import restate_daily_balances
from bursar.plans import loads
from bursar.plans.balances import daily_balance_restatement
from bursar.sources.extracts import read_table
from bursar.sources.scratch import materialize
from bursar.sources.warehouse import Warehouse
from bursar.streaming.ledger import stream_high_risk_watchlist
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    table,
    write_tables,
)

ROWS, CUSTOMERS = 20_000, 100

# Under these the ledger below fills several tasks, and its busy customer is hot.
LARGE_LEDGER_CONF = {
    "bursar.hotKeys.sampleFraction": "1.0",
    "bursar.hotKeys.minRows": "1000",
    "bursar.shuffle.rowsPerTask": "5000",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
}


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """A ledger that is made up for the test, with a tenth of its rows on customer 0, and a short feed."""
    ledger = [
        (
            key,
            key % CUSTOMERS if key % 10 else 0,
            "Deposit",
            key,
            date(2024, 1, 1) + timedelta(key // CUSTOMERS),
            "DE",
        )
        for key in range(ROWS)
    ]
    feed = [
        (key, "2024-07-01", ROWS + key, key, "Deposit", "5", f"2024-0{key % 7 + 1}-15")
        for key in range(CUSTOMERS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        bank_customers=[(key,) for key in range(CUSTOMERS)],
        bank_transactions=ledger,
        transaction_feed=feed,
    )


def rows_read(spark, action: Callable[[], object]) -> int:
    """The rows that Spark reads from files while `action` runs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = [
        stage
        for stage in range(first, context.dagScheduler().nextStageId())
        if tracker.getStageInfo(stage)
    ]
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def count_ledger_scans(spark, job, data_dir: str) -> float:
    """How many times the ledger's number of rows a job reads, for a result that matches its SQL."""
    results = []
    with settings(spark, LARGE_LEDGER_CONF):
        count = rows_read(spark, lambda: results.append(job(spark, data_dir)))
    assert_matches_sql(results[0], data_dir, plain_sql(job))
    return count / ROWS


def test_period_close_shares_its_passes_over_the_ledger(spark, bank_dir):
    assert 1 < count_ledger_scans(spark, loads.bank_period_close, bank_dir) < 12


def test_period_close_counts_odd_rows_and_earlier_feeds_and_stores_the_plain_reports(
    spark, tmp_path, warehouse
):
    # Made up for the test: rows without a customer, date or amount, a copied message, and ids sent twice.
    ledger = [
        (10, 1, "Deposit", "5", "2024-06-01"),
        (20, 1),
        (30, None, "Deposit", "7"),
        (40, 9),
        (50, 2, "", "1"),
    ]
    first = [(1, "2024-07-01", 15, 1, "Deposit", "2", "2024-07-01")] * 2 + [
        (2, "2024-07-01", 15, 2)
    ]
    second = [
        (key, "2024-07-02", *ids)
        for key, ids in enumerate([(20, 2), (60, None), (None, 1), (5, 2)], 3)
    ]
    data_dir = write_tables(
        tmp_path / "data", bank_customers=[(1,), (2,), (3,)], bank_transactions=ledger
    )
    for messages, counts in (
        ([], [(1, 0, 2), (2, 0, 1), (3, 0, 0)]),
        (first, [(1, 1, 3), (2, 0, 1), (3, 0, 0)]),
        (second, [(1, 1, 3), (2, 1, 2), (3, 0, 0)]),
    ):
        pq.write_table(
            make_arrow_table("transaction_feed", messages),
            f"{data_dir}/transaction_feed.parquet",
        )
        closed = loads.bank_period_close(spark, data_dir, warehouse=warehouse)
        assert (
            collect_sorted_rows(
                closed, "customer_id", "posted_transactions", "ledger_transactions"
            )
            == counts
        )

    store = Warehouse(spark, warehouse)
    assert collect_sorted_rows(
        store.read("bank_load_report"), "rows_read", "rows_loaded", "no_parent"
    ) == [(3, 3, 0), (5, 4, 1)]
    for report in (customer_activity_report, fraud_risk_report):
        alone = report(
            store.read("bank_customers"),
            store.read("bank_transactions"),
            loads.PERIOD_END,
        )
        assert collect_sorted_rows(store.read(report.__name__)) == collect_sorted_rows(
            alone
        )


def test_restatement_reads_the_stored_days_only_to_restate_and_to_rewrite_them(
    spark, bank_dir
):
    assert 1 < count_ledger_scans(spark, daily_balance_restatement, bank_dir) < 7


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_restating_shuffles_the_stored_days_once(spark, bank_dir, capsys, threshold):
    tx = read_table(spark, bank_dir, "bank_transactions")
    with settings(
        spark, LARGE_LEDGER_CONF | {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ):
        restate_daily_balances(
            materialize(daily_closing_balance(tx)), tx.filter("amount < 50")
        ).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sum("balance_date" in columns for columns in shuffled) == 1


@pytest.mark.parametrize("ledger_rows", [0, 1, None])
def test_restatement_carries_earlier_days_forward_and_ignores_odd_rows(
    spark, tmp_path, warehouse, ledger_rows
):
    # Made up for the test: rows without a customer, date or amount, a copied message, and an id sent twice.
    ledger = [
        (1, None, "Deposit", "9", "2024-01-01"),
        (2, 1, "Deposit", "9"),
        (3, 1, "Deposit", "50", "2024-01-01"),
        (4, 1, None, "20", "2024-01-02"),
        (5, 1, "Deposit", None, "2024-01-04"),
        (6, 2, "Deposit", "7", "2024-01-02"),
    ]
    sent = [
        (1, 11, 1, "Deposit", "5", "2024-01-03"),
        (1, 11, 1, "Deposit", "5", "2024-01-03"),
        (2, 11, 1, "Deposit", "6", "2024-01-01"),
        (3, 12, 2, "Deposit", None, "2024-01-02"),
        (4, 13, 2, "Deposit", "1", "2024-01-09"),
        (5, 14, 3, "Withdrawal", "1", "2024-01-01"),
        (6, 15, 1, "Deposit", "1", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        bank_customers=[(1,), (2,), (3,)],
        bank_transactions=ledger[:ledger_rows],
        transaction_feed=[(key, "2024-07-01", *message) for key, *message in sent],
    )
    changes = daily_balance_restatement(spark, data_dir, warehouse=warehouse)
    assert_matches_sql(changes, data_dir, plain_sql(daily_balance_restatement))
    store = Warehouse(spark, warehouse)
    both = read_table(spark, data_dir, "bank_transactions").union(
        store.read("daily_closing_balance_additions")
    )
    assert collect_sorted_rows(
        store.read("daily_closing_balance")
    ) == collect_sorted_rows(daily_closing_balance(both))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_watchlist_counts_odd_rows_after_a_first_batch_without_tallies(
    spark, tmp_path, warehouse, file_format
):
    # Made up for the test: rows without a customer, date, amount or location, and an id that comes three times.
    undated = [
        (1, 1, "Transfer", "5", None, None, 1),
        (2, None, "Transfer", "5", "2024-01-01"),
    ]
    copied = (3, 2, "Deposit", "5", "2024-01-01")
    abroad = [
        (4, 3, "Withdrawal", None, "2024-01-01", "DE"),
        (5, 3, "Withdrawal", None, "2024-01-01", "FR"),
    ]
    for rows, listed in (
        (undated, [(1, 0, 0, 1)]),
        ([copied, copied, abroad[0]], [(1, 0, 0, 1)]),
        ([copied, abroad[1]], [(1, 0, 0, 1), (2, 0, 3, 0), (3, 2, 0, 0)]),
    ):
        files = f"{tmp_path}/data/bank_transactions.{file_format}"
        table(spark, "bank_transactions", rows).coalesce(1).write.save(
            files, file_format, "append"
        )
        assert (
            collect_sorted_rows(
                stream_high_risk_watchlist(
                    spark, f"{tmp_path}/data", warehouse=warehouse
                )
            )
            == listed
        )
