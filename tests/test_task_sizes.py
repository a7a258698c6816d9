"""Tests that task count, rather than task size, scales with the ledger without changing the results."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from bursar.models.transactions import suspicious_transaction_scores
from bursar.operators.amounts import anomalous_amounts_backfill, amount_stats_by_type
from bursar.operators.balances import daily_closing_balance
from bursar.operators.day_tallies import aggregate_daily_counts, build_daily_count_rows
from bursar.operators.flows import daily_flows
from bursar.operators.quality import key_violations, find_orphan_ids
from bursar.operators.risk import risk_level_history
from bursar.operators.signals import with_signals
from bursar.operators.stored_balances import restate_daily_balances
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import with_membership
from bursar.sources.scratch import Scratch, materialize
from tests.support import LARGE_SCALE_SETTINGS, collect_sorted_rows, settings, table

ROWS, CUSTOMERS, ROWS_PER_TASK = 8000, 800, 500


@pytest.fixture
def small_tasks(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "2",
        "bursar.shuffle.rowsPerTask": str(ROWS_PER_TASK),
        "bursar.hotKeys.minRows": "100",
    }
    with settings(spark, LARGE_SCALE_SETTINGS | conf_overrides):
        yield


@pytest.fixture(scope="module")
def ledger(spark):
    """Build a synthetic ledger with ten withdrawals per customer, spaced a month apart."""
    rows = [
        (
            i,
            i % CUSTOMERS,
            "Withdrawal",
            i % 97 + 1,
            date(2023, 8, 1) + timedelta(i // CUSTOMERS * 31),
            "DE",
        )
        for i in range(ROWS)
    ]
    return materialize(table(spark, "bank_transactions", rows))


def assert_tasks_are_small(df: DataFrame, expected_count: int) -> None:
    """Assert the row count and that no partition exceeds twice its target share (`ROWS_PER_TASK / ROWS`)."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert len(partition_ids) == expected_count
    assert (
        partition_ids.value_counts().max() <= 2 * expected_count * ROWS_PER_TASK / ROWS
    )


@pytest.mark.parametrize("operator", [daily_flows, with_signals])
def test_report_operators_run_in_small_tasks(small_tasks, ledger, operator):
    assert_tasks_are_small(operator(ledger), ROWS)


def test_primary_key_check_runs_in_small_tasks(small_tasks, ledger):
    duplicate_keys_df = ledger.select(F.floor(F.col("transaction_id") / 2).alias("key"))
    assert_tasks_are_small(key_violations(duplicate_keys_df, "key"), ROWS // 2)


def test_lookups_run_in_small_tasks(small_tasks, ledger):
    assert_tasks_are_small(
        with_membership(ledger, ledger.where("amount < 9"), "transaction_id", "posted"),
        ROWS,
    )


def test_key_exceeding_rows_per_task_is_hot_even_with_few_shuffle_partitions(
    spark, small_tasks
):
    df = spark.range(ROWS).select(F.greatest("id", F.lit(ROWS_PER_TASK)).alias("key"))
    assert collect_sorted_rows(df.where(HotKeys(df, "key").test).distinct()) == [
        (ROWS_PER_TASK,)
    ]


def test_medians_and_anomaly_backfill_run_in_small_tasks(small_tasks, ledger):
    assert_tasks_are_small(amount_stats_by_type(ledger), CUSTOMERS)
    assert_tasks_are_small(anomalous_amounts_backfill(ledger), ROWS)


def test_foreign_key_check_against_large_parent_runs_in_small_tasks(
    spark, small_tasks, ledger, capsys
):
    orphans_df = find_orphan_ids(
        spark.range(-1000, 1000), "id", ledger, "transaction_id"
    )
    assert_tasks_are_small(orphans_df, 1000)
    orphans_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Exchange")


def test_risk_history_is_built_in_small_tasks(spark, small_tasks, ledger):
    customers_df = spark.range(CUSTOMERS).toDF("customer_id")
    with_duplicates_df = ledger.unionByName(ledger.where("transaction_id < 10"))
    assert_tasks_are_small(
        risk_level_history(
            customers_df, with_duplicates_df, date(2023, 8, 1), date(2024, 7, 1)
        ),
        12 * CUSTOMERS,
    )


def test_balances_are_built_and_restated_in_small_tasks(small_tasks, ledger):
    balances_df = daily_closing_balance(ledger)
    assert_tasks_are_small(balances_df, ROWS)
    assert_tasks_are_small(
        restate_daily_balances(
            materialize(balances_df), ledger.where(F.col("transaction_id") < CUSTOMERS)
        ),
        ROWS,
    )


def test_daily_counts_for_large_batch_are_aggregated_in_small_tasks(
    small_tasks, ledger
):
    assert_tasks_are_small(
        aggregate_daily_counts(build_daily_count_rows(ledger)), 2 * ROWS
    )


def test_scoring_shuffles_ledger_twice_and_never_shuffles_features(
    spark, small_tasks, ledger, monkeypatch, capsys
):
    original_save = Scratch.save

    def explain_and_save(self, name, df):
        df.explain("formatted")
        return original_save(self, name, df)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    customers_df = spark.range(CUSTOMERS + 5).select(
        F.col("id").alias("customer_id"), F.lit("DE").alias("country")
    )
    split_date = date(2024, 1, 1)
    scores_df = suspicious_transaction_scores(
        ledger, customers_df, ledger.where("amount > 90"), split_date
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("transaction_date" in columns for columns in shuffle_inputs) == 2
    assert not any("usual" in columns for columns in shuffle_inputs)
    expected_df = ledger.where(F.col("transaction_date") >= split_date).select(
        "transaction_id", F.col("amount") > 90
    )
    assert collect_sorted_rows(
        scores_df, "transaction_id", "flagged"
    ) == collect_sorted_rows(expected_df)
