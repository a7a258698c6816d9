"""Tests for order-dependent jobs on small, dense tables where most rows are boundary cases or ties."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from bursar.catalog import plain_sql
from bursar.operators.cover import compute_policy_cover_depletion
from bursar.plans import claim_analysis, monitoring
from bursar.sources.extracts import read_tables
from tests.support import assert_matches_sql, collect_sorted_rows, table, write_tables


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    rng = random.Random(3)
    rows = [
        (
            transaction_id,
            rng.choice([1, 1, 2, 3]),
            rng.choice(["Deposit", "Withdrawal", "Transfer"]),
            rng.choice(
                ["-1000", "1000", "3999.99", "4000", "4000", "5000", "5000.01", None]
            ),
            date(2024, 1, 1) + timedelta(rng.randrange(100)),
            "ES",
            rng.choice([1, 2, 2]),
        )
        for transaction_id in rng.sample(range(10**6), 900)
    ]
    return write_tables(tmp_path_factory.mktemp("dense"), bank_transactions=rows)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.rolling_large_flows,
        monitoring.split_deposit_alerts,
        monitoring.round_trip_transfers,
    ],
)
def test_job_matches_sql_on_dense_transactions(spark, dense_dir, as_if_huge, job):
    result = job(spark, dense_dir)
    assert_matches_sql(result, dense_dir, plain_sql(job))
    assert result.count() > 10


def test_cover_depletion_with_multiple_hot_keys_and_edge_case_limits(
    spark, tmp_path, as_if_huge
):
    rng = random.Random(5)
    policies = [
        (policy_id, cover, "Active")
        for policy_id, cover in enumerate(["-5", "0", "40", "900", "99999999.99"])
    ]
    claim_dates = [None, *(date(2024, 1, day) for day in range(1, 9))]
    claims = [
        (
            claim_id,
            1,
            rng.randrange(5),
            f"{rng.lognormvariate(2, 2):.2f}",
            rng.choice(claim_dates),
        )
        for claim_id in rng.sample(range(-(2**19), 2**19), 500)
    ]
    data_dir = write_tables(tmp_path, policies=policies, claims=claims)
    result = compute_policy_cover_depletion(
        *read_tables(spark, data_dir, "claims", "policies"), slice_claims=16
    )
    assert_matches_sql(
        result, data_dir, plain_sql(claim_analysis.policy_cover_depletion)
    )


@pytest.mark.parametrize(
    "amounts",
    [
        [1] * 150,
        [
            amount
            for large_amount in range(100, 25, -1)
            for amount in (1, large_amount)
        ],  # each large claim exceeds the remaining cover by 1
        [500, 51, 50, 25, 25, 13, 12, 6, 6, 3, 3, 2, 1]
        * 3,  # each covered claim uses about half the remaining cover
    ],
    ids=["equal", "near misses", "halving"],
)
def test_cover_depletion_for_hot_key_matches_sequential_reference(
    spark, as_if_huge, amounts
):
    claims = [
        (claim_id, 1, 1, amount, date(2024, 1, 1) + timedelta(claim_id // 2))
        for claim_id, amount in enumerate(amounts)
    ]
    policies = table(spark, "policies", [(1, 100, "Active")])
    result = compute_policy_cover_depletion(
        table(spark, "claims", claims), policies, slice_claims=2
    )
    assert collect_sorted_rows(
        result, "claim_id", "covered", "remaining_cover"
    ) == replay_claims(claims, cover=100)


def test_cover_depletion_with_policy_skew_and_random_claim_ids(spark, as_if_huge):
    rng = random.Random(6)
    claims = [
        (
            rng.getrandbits(64) - 2**63,
            1,
            rng.randrange(1, 300) * (i % 3 > 0),
            rng.randrange(1, 90),
            "2024-01-01",
        )
        for i in range(6000)
    ]
    policies = table(
        spark, "policies", [(policy_id, 50_000, "Active") for policy_id in range(300)]
    )
    result = compute_policy_cover_depletion(table(spark, "claims", claims), policies)
    assert collect_sorted_rows(
        result, "claim_id", "covered", "remaining_cover"
    ) == replay_claims(claims, cover=50_000)


def replay_claims(claims: list[tuple], cover: int) -> list[tuple]:
    remaining_cover, outcomes = {}, []
    for claim_id, _, policy_id, amount, _ in sorted(
        claims, key=lambda claim: (claim[4], claim[0])
    ):
        is_covered = amount <= remaining_cover.setdefault(policy_id, cover)
        remaining_cover[policy_id] -= amount * is_covered
        outcomes.append((claim_id, is_covered, remaining_cover[policy_id]))
    return sorted(outcomes)
