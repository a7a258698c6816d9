"""Claim processing jobs and read-only previews of their output.

`claim_ids` is a DataFrame with a `claim_id` column; if it is omitted, the job decides every claim.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.claim_rules import PENDING, is_frequent_claimant
from bursar.functions.dates import EXTRACT_TIME, timestamp_ntz_literal
from bursar.operators import claim_decisions
from bursar.operators.claim_repairs import (
    CORRECTIONS_SCHEMA,
    compute_claim_repairs,
    build_correction_entries,
)
from bursar.operators.loading import filter_new_rows
from bursar.plans import claim_posting
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.sources.extracts import read_table, read_tables
from bursar.sources.live_tables import LiveTable, block_by_id
from bursar.sources.parallel import run_in_parallel
from bursar.sources.scratch import materialize, scratch_scope
from bursar.sources.warehouse import Warehouse

CORRECTIONS = "claim_corrections"
REPAIRS = LiveTable(
    "claim_repairs",
    "claim_id bigint, status string, amount_due decimal(10,2), paid_before decimal(22,2), adjustment decimal(22,2),"
    " case_action string",
    block_by_id("claim_id"),
    ["claim_id"],
)

_DECISION_COLUMNS = (
    "claim_id",
    "customer_id",
    "policy_id",
    "claim_amount",
    "status",
    "pay",
    "open_fraud_case",
    "resolution_date",
    *claim_decisions.RULE_INPUT_COLUMNS,
)
_OUTCOME_COLUMNS = (
    "claim_id",
    "status",
    "resolution_date",
    "payment_count",
    "paid_total",
    "case_count",
)


@scratch_scope()
def process_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    claim_ids: DataFrame | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Atomically approve or reject claims, pay the approved ones and open cases for suspected fraud.

    Each run ingests new claims from `data_dir` and evaluates them against its current policies. Claims
    never get a duplicate payment or case, so the job is safe to rerun. Returns the decisions.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    decisions = claim_posting.build_checked_decisions(
        store, read_table(spark, data_dir, "policies"), now, claim_ids
    )
    return claim_posting.finish_run(claim_posting.begin_run(store, decisions)).select(
        *_DECISION_COLUMNS
    )


@scratch_scope()
def process_claims_unchecked(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    claim_ids: DataFrame | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Process, pay and flag every claim without validation, as a baseline.

    Not idempotent: each run pays and flags the claims again. Returns the stored claims after the run.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    claims = store.read("claims")
    decisions = claim_decisions.decide_claims_unchecked(claims, now, claim_ids)
    claim_posting.finish_run(
        claim_posting.begin_run(
            store,
            decisions.withColumns(
                {"new_payment": F.lit(True), "new_case": F.lit(True)}
            ),
        )
    )
    claim_counts = claim_decisions.lifetime_claim_count(claims)
    outcomes = lookup_join(
        _read_stored_outcomes(store),
        claim_counts,
        ["customer_id"],
        hot=HotKeys(claims, "customer_id"),
    )
    return outcomes.select(
        *_OUTCOME_COLUMNS,
        is_frequent_claimant(F.col("lifetime_claims")).alias("frequent_claimant"),
    )


@scratch_scope()
def process_pending_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Resume any interrupted claim run, then decide the claims that are still pending.

    Includes new claims from `data_dir`, and writes nothing if no claims are new or pending.
    Returns all stored claims after the run.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    if not _read_pending_claims(store).isEmpty():
        claim_posting.finish_run(
            claim_posting.begin_run(store, _decide_pending_claims(store, data_dir, now))
        )
    return _read_stored_outcomes(store).select(*_OUTCOME_COLUMNS)


@scratch_scope()
def process_claims_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: interrupt a run on the pending claims after its payment write, then resume it.

    Uses the same recovery step that every claim job starts with, given only the warehouse path.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    interrupted_run = claim_posting.begin_run(
        store, _decide_pending_claims(store, data_dir, now)
    )
    claim_posting.post_payments(
        interrupted_run, interrupted_run.written(claim_posting.DECISIONS)
    )

    reopened_store = Warehouse(spark, store.folder.root)
    claim_posting.resume_interrupted_run(reopened_store)
    return _read_stored_outcomes(reopened_store).select(*_OUTCOME_COLUMNS)


@scratch_scope()
def unchecked_claims_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Re-evaluate claims processed without validation, and record corrections for incorrect payments and cases.

    Existing payments and cases are not modified; adjustments and case withdrawals go to `claim_corrections`.
    Returns the latest repair for each repaired claim, so a rerun returns the same rows.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    claims, payments, cases = (
        table.read(store) for table in claim_posting.POSTING_TABLES
    )
    corrections = store.read_or_empty(CORRECTIONS, CORRECTIONS_SCHEMA)
    repairs = materialize(
        compute_claim_repairs(
            claims,
            read_table(spark, data_dir, "policies"),
            payments,
            cases,
            corrections,
            now,
        )
    )
    if not repairs.isEmpty():
        with store.run() as run:
            run_in_parallel(
                spark,
                lambda: claim_posting.post_statuses(run, repairs),
                lambda: claim_posting.post_cases(run, repairs),
                lambda: run.append(CORRECTIONS, build_correction_entries(repairs)),
                lambda: REPAIRS.update(run, repairs),
            )
    return REPAIRS.read(store)


@scratch_scope()
def claim_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    warehouse: str | None = None,
) -> DataFrame:
    """Append each claim's decision and reasons to the audit table, once per claim and timestamp."""
    claims, policies = read_tables(spark, data_dir, "claims", "policies")
    entries = claim_decisions.claim_audit_log(
        claim_decisions.decide_claims(claims, policies, now)
    )
    store = Warehouse(spark, warehouse)
    matches_run_time = F.col("logged_at") == timestamp_ntz_literal(now)
    existing_entries = store.read_or_empty("claim_audit_log", entries.schema).filter(
        matches_run_time
    )
    with store.run() as run:
        run.append(
            "claim_audit_log", filter_new_rows(entries, existing_entries, ["claim_id"])
        )
    return store.read("claim_audit_log").filter(matches_run_time)


def requested_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims listed in `claim_requests`, without duplicates."""
    return claim_decisions.select_claims(
        *read_tables(spark, data_dir, "claims", "claim_requests")
    )


def claim_status_preview(
    spark: SparkSession, data_dir: str, *, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Preview the claims table with the decisions on the requested claims applied."""
    claims = read_table(spark, data_dir, "claims")
    return claim_decisions.apply_claim_status(
        claims, _decide_requested_claims(spark, data_dir, now)
    )


def claim_payments_due(
    spark: SparkSession, data_dir: str, *, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the payments due on the requested claims, including any already made."""
    return claim_decisions.claim_payments(
        _decide_requested_claims(spark, data_dir, now)
    )


def claim_fraud_cases_due(
    spark: SparkSession, data_dir: str, *, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the fraud cases triggered by the requested claims, including any already opened."""
    return claim_decisions.claim_fraud_cases(
        _decide_requested_claims(spark, data_dir, now)
    )


def unposted_claim_entries(
    spark: SparkSession, data_dir: str, *, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the payments and fraud cases that are due on the requested claims but not yet posted."""
    payments, cases = read_tables(spark, data_dir, "payments", "fraud_cases")
    return claim_decisions.unposted_claim_entries(
        _decide_requested_claims(spark, data_dir, now), payments, cases
    )


def _read_pending_claims(store: Warehouse) -> DataFrame:
    return store.read("claims").filter(F.col("status") == PENDING)


def _decide_pending_claims(store: Warehouse, data_dir: str, now: datetime) -> DataFrame:
    return claim_posting.build_checked_decisions(
        store,
        read_table(store.spark, data_dir, "policies"),
        now,
        _read_pending_claims(store),
    )


def _read_stored_outcomes(store: Warehouse) -> DataFrame:
    return claim_decisions.with_payment_and_case_totals(
        store.read("claims"), store.read("payments"), store.read("fraud_cases")
    )


def _decide_requested_claims(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    claims, policies, requests = read_tables(
        spark, data_dir, "claims", "policies", "claim_requests"
    )
    return claim_decisions.decide_claims(claims, policies, now, requests)
