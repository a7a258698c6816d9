"""Tests for scans, predicate pushdown and shuffles in physical query plans."""

from __future__ import annotations

import re

import pytest

from bursar.functions.dates import EXTRACT_DATE, EXTRACT_TIME
from bursar.operators import (
    activity,
    balances,
    claim_decisions,
    flows,
    quality,
    risk,
    signals,
)
from bursar.scale import hot_keys
from bursar.sources.extracts import read_tables
from bursar.sources.scratch import Scratch
from tests.support import sample_dir, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


@pytest.fixture
def bank(spark):
    return read_tables(
        spark, sample_dir("sf0.001"), "bank_customers", "bank_transactions"
    )


@pytest.fixture
def side_plans(plan_of, monkeypatch, as_if_huge):
    """Capture the plans of intermediate DataFrames that an operator samples or writes when hot keys are present."""
    plans = []
    original_save = Scratch.save
    original_estimate = hot_keys._estimate

    def spy_save(self, name, df):
        plans.append(plan_of(df))
        return original_save(self, name, df)

    def spy_estimate(df, keys, limit):
        plans.append(plan_of(df))
        return original_estimate(df, keys, limit)

    monkeypatch.setattr(Scratch, "save", spy_save)
    monkeypatch.setattr(hot_keys, "_estimate", spy_estimate)
    return plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_activity_report_scans_transactions_once_with_column_pruning(plan_of, bank):
    plan = plan_of(activity.customer_activity_report(*bank, EXTRACT_DATE))
    assert plan.count("bank_transactions.parquet") == 1
    assert (
        "struct<customer_id:bigint,transaction_type:string,amount:decimal(12,2),transaction_date:date>"
        in plan
    )
    assert count_shuffles(plan) == 3


def test_lookback_filter_is_pushed_down(plan_of, bank):
    plan = plan_of(flows.transaction_summary(bank[1], EXTRACT_DATE))
    assert "GreaterThanOrEqual(transaction_date,2023-07-01)" in plan


@pytest.mark.parametrize(
    "operator",
    [
        signals.transaction_fraud_signals,
        signals.fraud_signal_counts,
        balances.running_balance,
        balances.latest_balance,
    ],
)
def test_row_level_operators_use_one_shuffle_and_no_joins(plan_of, bank, operator):
    plan = plan_of(operator(bank[1]))
    assert count_shuffles(plan) == 1 and not re.search("Join|Cartesian|Python", plan)


def test_fraud_report_with_hot_keys_scans_transactions_three_times_and_sorts_once(
    plan_of, side_plans, bank
):
    plans = plan_of(risk.fraud_risk_report(*bank, EXTRACT_DATE)) + "".join(side_plans)
    assert "_lane" in plans and plans.count("bank_transactions.parquet") == 3
    assert plans.count("rangepartitioning") == 1


def test_running_balance_with_hot_keys_scans_transactions_three_times(
    plan_of, side_plans, bank
):
    plans = plan_of(balances.running_balance(bank[1])) + "".join(side_plans)
    assert "_block" in plans and plans.count("bank_transactions.parquet") == 3


def test_top_customers_applies_partial_window_group_limit(plan_of, bank):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(activity.top_customers_by_flow(*bank, EXTRACT_DATE)),
    )


def test_orphan_audit_aggregates_before_join(plan_of, bank):
    customers, tx = bank
    plan = plan_of(quality.find_orphan_ids(tx, "customer_id", customers, "customer_id"))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_claim_decisions_do_not_force_broadcast(spark, plan_of):
    claims, policies = read_tables(spark, sample_dir("sf0.001"), "claims", "policies")
    plan = plan_of(claim_decisions.decide_claims(claims, policies, EXTRACT_TIME))
    assert not re.search("Broadcast|Cartesian|Python", plan)
