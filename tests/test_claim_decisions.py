"""Tests for claim decisions on hand-computed cases and the warehouse updates from posting them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from bursar.functions.dates import EXTRACT_TIME
from bursar.plans import claim_posting
from bursar.plans.claim_analysis import frequent_claimants
from bursar.plans.claim_processing import (
    claim_audit_log,
    process_claims,
    process_claims_restart,
    process_claims_unchecked,
    process_pending_claims,
    unchecked_claims_repair,
)
from bursar.sources.extracts import read_table
from bursar.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, read_stored_rows, write_tables

POLICIES = [
    (1, "1000", "Active"),
    (2, "1000", "Lapsed"),
    (3, "1000", None),
    (4, None, "Active"),
    (5, "0.35", "Active"),
]

# Claim ID, customer ID, policy ID, amount, claim date, expected status, expected fraud flag.
CASES = [
    (1, 1, 1, "800.00", "2024-06-01", "Approved", False),  # exactly 80% of the cover
    (2, 2, 1, "800.01", "2024-06-01", "Approved", True),  # flagged and still paid
    (3, 3, 1, "1000.00", "2024-06-01", "Approved", True),
    (4, 4, 1, "1000.01", "2024-06-01", "Rejected", True),
    (5, 5, 2, "10", "2024-06-01", "Rejected", False),
    (6, 6, 3, "10", "2024-06-01", "Approved", False),  # null policy status
    (7, 7, 4, "9999", "2024-06-01", "Approved", False),  # null cover
    (8, 8, 99, "9999", "2024-06-01", "Approved", False),  # no matching policy
    (
        9,
        9,
        5,
        "0.28",
        "2024-06-01",
        "Approved",
        False,
    ),  # floating-point rounding would flag it
    (
        10,
        10,
        1,
        "10",
        "2023-07-01",
        "Approved",
        True,
    ),  # four recent claims, one on the cutoff
    (11, 10, 1, "10", "2024-01-01", "Approved", True),
    (
        12,
        10,
        2,
        "10",
        "2024-06-01",
        "Rejected",
        True,
    ),  # rejected claims count as recent
    (
        13,
        10,
        1,
        "10",
        "2024-08-01",
        "Approved",
        True,
    ),  # future-dated claims count as recent
    (
        14,
        10,
        1,
        "10",
        "2020-01-01",
        "Approved",
        True,
    ),  # old claims use the recent count as of the run date
    (
        15,
        11,
        1,
        "10",
        "2023-06-30",
        "Approved",
        False,
    ),  # four claims, but only three recent
    (16, 11, 1, "10", "2024-01-01", "Approved", False),
    (17, 11, 1, "10", "2024-02-01", "Approved", False),
    (18, 11, 1, "10", "2024-03-01", "Approved", False),
]
POSTING_TABLE_NAMES = ("claims", "payments", "fraud_cases")
EXPECTED = {
    "claims": [(case[0], case[5], EXTRACT_TIME) for case in CASES],
    "payments": [
        (*case[:3], EXTRACT_TIME, Decimal(case[3]))
        for case in CASES
        if case[5] == "Approved"
    ],
    "fraud_cases": [
        (case[1], case[0], "Possible Fraud", EXTRACT_TIME) for case in CASES if case[6]
    ],
}
INITIAL_STATE = {
    "claims": [(case[0], "Pending", None) for case in CASES],
    "payments": [],
    "fraud_cases": [],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    claims = [(*case[:5], "Pending") for case in CASES]
    return write_tables(
        tmp_path_factory.mktemp("claims"), policies=POLICIES, claims=claims
    )


def read_posting_tables(spark, warehouse) -> dict[str, list[tuple]]:
    tables = read_stored_rows(spark, warehouse, *POSTING_TABLE_NAMES)
    return {**tables, "claims": [(claim[0], *claim[5:]) for claim in tables["claims"]]}


def test_posting_decisions_is_idempotent(spark, data_dir, warehouse):
    for _ in range(2):
        decisions = process_claims(spark, data_dir, warehouse=warehouse)
        assert collect_sorted_rows(
            decisions, "claim_id", "status", "open_fraud_case"
        ) == [(case[0], *case[5:]) for case in CASES]
        assert read_posting_tables(spark, warehouse) == EXPECTED


def test_incremental_processing_matches_full_run(spark, data_dir, warehouse):
    selected_ids = spark.createDataFrame(
        [(11,), (11,), (999,), (None,)], "claim_id int"
    )
    decisions = process_claims(
        spark, data_dir, claim_ids=selected_ids, warehouse=warehouse
    )
    assert collect_sorted_rows(
        decisions, "claim_id", "recent_claims", "open_fraud_case"
    ) == [(11, 4, True)]
    assert [
        claim[0]
        for claim in read_posting_tables(spark, warehouse)["claims"]
        if claim[1] != "Pending"
    ] == [11]
    process_pending_claims(spark, data_dir, warehouse=warehouse)
    assert read_posting_tables(spark, warehouse) == EXPECTED


def test_failed_run_raises_hides_partial_writes_and_can_resume(
    spark, data_dir, warehouse, monkeypatch
):
    def failing_post_cases(run, decisions):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space left"):
        patch.setattr(claim_posting, "post_cases", failing_post_cases)
        process_claims(spark, data_dir, warehouse=warehouse)
    assert read_posting_tables(spark, warehouse) == INITIAL_STATE
    process_pending_claims(spark, data_dir, warehouse=warehouse)
    assert read_posting_tables(spark, warehouse) == EXPECTED


@pytest.mark.parametrize(
    "last_write", [claim_posting.post_statuses, claim_posting.post_cases]
)
def test_restart_needs_only_the_warehouse(spark, data_dir, warehouse, last_write):
    store = claim_posting.open_books(spark, data_dir, warehouse)
    policies = read_table(spark, data_dir, "policies")
    run = claim_posting.begin_run(
        store,
        claim_posting.build_checked_decisions(store, policies, EXTRACT_TIME, None),
    )
    last_write(run, run.written(claim_posting.DECISIONS))
    process_pending_claims(
        spark, warehouse, now=datetime(2030, 1, 1), warehouse=warehouse
    )
    assert read_posting_tables(spark, warehouse) == EXPECTED
    assert [len(store.folder.entries(name)) for name in POSTING_TABLE_NAMES] == [
        2,
        2,
        2,
    ], "each is copied once and posted once"


@pytest.mark.parametrize("job", [process_claims, process_pending_claims])
def test_second_extract_uses_current_data_without_duplicate_payments(
    spark, tmp_path, warehouse, job
):
    def make_pending_claim(claim_id: int, policy_id: int) -> tuple:
        return claim_id, claim_id, policy_id, "10", "2024-06-01", "Pending"

    active_policies = [(1, "1000", "Active"), (2, "1000", "Active")]
    job(
        spark,
        write_tables(
            tmp_path / "first",
            policies=active_policies,
            claims=[make_pending_claim(1, 2)],
        ),
        warehouse=warehouse,
    )
    second_extract_dir = write_tables(
        tmp_path / "second",
        policies=[(1, "1000", "Cancelled"), active_policies[1]],
        claims=[
            make_pending_claim(1, 2),
            make_pending_claim(2, 1),
            make_pending_claim(3, 2),
            make_pending_claim(4, 2),
        ],
        payments=[(4, 4, 2, "2024-06-02", "10")],
    )
    for _ in range(2):
        result = job(spark, second_extract_dir, warehouse=warehouse)
        expected_statuses = [
            (1, "Approved"),
            (2, "Rejected"),
            (3, "Approved"),
            (4, "Approved"),
        ]
        assert collect_sorted_rows(result, "claim_id", "status") == expected_statuses
        assert [
            payment[0] for payment in read_posting_tables(spark, warehouse)["payments"]
        ] == [1, 3, 4]


def test_corrected_claim_is_reprocessed_with_updated_amount(spark, tmp_path, warehouse):
    for amount, status in (("2000", "Rejected"), ("200", "Approved")):
        data_dir = write_tables(
            tmp_path / amount,
            policies=POLICIES,
            claims=[(1, 1, 1, amount, None, "Pending")],
        )
        assert collect_sorted_rows(
            process_claims(spark, data_dir, warehouse=warehouse), "status"
        ) == [(status,)]
    assert read_posting_tables(spark, warehouse)["payments"] == [
        (1, 1, 1, EXTRACT_TIME, 200)
    ]


def test_repair_posts_one_correction_per_invalid_payment_or_fraud_case(
    spark, data_dir, warehouse
):
    process_claims_unchecked(spark, data_dir, warehouse=warehouse)
    tables_before = read_posting_tables(spark, warehouse)
    expected_corrections = [
        (case[0], "adjustment", -Decimal(case[3]))
        for case in CASES
        if case[5] == "Rejected"
    ]
    expected_corrections += [
        (case[0], "case_withdrawal", None) for case in CASES if not case[6]
    ]
    for _ in range(2):
        assert unchecked_claims_repair(
            spark, data_dir, warehouse=warehouse
        ).count() == len(CASES)
        assert read_posting_tables(spark, warehouse) == {
            **tables_before,
            "claims": EXPECTED["claims"],
        }
        corrections = Warehouse(spark, warehouse).read("claim_corrections")
        assert collect_sorted_rows(
            corrections, "claim_id", "correction", "amount"
        ) == sorted(expected_corrections)


def test_restart_job_is_idempotent(spark, data_dir, warehouse):
    for _ in range(2):
        process_claims_restart(spark, data_dir, warehouse=warehouse)
        assert read_posting_tables(spark, warehouse) == EXPECTED


def test_unchecked_processing_pays_and_flags_all_claims_on_each_run(
    spark, data_dir, warehouse
):
    for run_count in (1, 2):
        outcomes = process_claims_unchecked(spark, data_dir, warehouse=warehouse)
        assert collect_sorted_rows(
            outcomes, "status", "payment_count", "case_count"
        ) == [("Processed", run_count, run_count)] * len(CASES)


def test_frequent_claimants_differ_from_the_one_year_rule(spark, data_dir):
    assert collect_sorted_rows(
        frequent_claimants(spark, data_dir), "customer_id", "still_flagged"
    ) == [(10, True), (11, False)]


def test_audit_log_has_one_row_per_claim_and_timestamp(spark, data_dir, warehouse):
    for now in (EXTRACT_TIME, datetime(2024, 7, 2, 9, 30), EXTRACT_TIME):
        assert (
            collect_sorted_rows(
                claim_audit_log(spark, data_dir, now=now, warehouse=warehouse),
                "logged_at",
            )
            == [(now,)] * 18
        )
    assert Warehouse(spark, warehouse).read("claim_audit_log").count() == 2 * len(CASES)
