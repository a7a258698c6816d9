"""Corrections for claims that were processed, paid and flagged without any checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.claim_rules import PROCESSED
from bursar.functions.money import TOTAL_TYPE, coalesce_total
from bursar.operators.claim_decisions import (
    decide_claims,
    aggregate_payments_by_claim,
    with_has_entry_flag,
)

ADJUSTMENT = "adjustment"
CASE_WITHDRAWAL = "case_withdrawal"
CORRECTIONS_SCHEMA = "claim_id bigint, correction string, amount decimal(22,2), corrected_at timestamp_ntz"


def compute_claim_repairs(
    claims: DataFrame,
    policies: DataFrame,
    payments: DataFrame,
    cases: DataFrame,
    corrections: DataFrame,
    now: datetime,
) -> DataFrame:
    """Apply the decision rules to every processed claim and compute the required `adjustment` and `case_action`.

    The adjustment is `amount_due` minus `paid_before`, so a negative value is an overpayment to
    recover. Previously posted `corrections` count as payments, so nothing is recovered twice.
    """
    decisions = decide_claims(
        claims, policies, now, claims.filter(F.col("status") == PROCESSED)
    )
    all_payments = payments.select("claim_id", "amount_payment").union(
        corrections.select("claim_id", "amount")
    )
    flagged = F.col("open_fraud_case")
    has_case = F.col("has_case")
    action = (
        F.when(flagged & has_case, "kept")
        .when(flagged, "opened")
        .when(has_case, "withdrawn")
        .otherwise("none")
    )
    amount_due = coalesce_total(F.when(F.col("pay"), F.col("claim_amount")))
    return (
        with_has_entry_flag(decisions, cases, "has_case")
        .join(aggregate_payments_by_claim(all_payments), "claim_id", "left")
        .select(
            *decisions.columns,
            amount_due.cast("decimal(10,2)").alias("amount_due"),
            coalesce_total("paid_total").alias("paid_before"),
            (amount_due - coalesce_total("paid_total"))
            .cast(TOTAL_TYPE)
            .alias("adjustment"),
            action.alias("case_action"),
            (flagged & ~has_case).alias("new_case"),
        )
    )


def build_correction_entries(repairs: DataFrame) -> DataFrame:
    """Build the entries to post from `compute_claim_repairs`: one per non-zero adjustment and per withdrawn case."""
    adjusted = F.col("adjustment") != 0
    withdrawn = F.col("case_action") == "withdrawn"
    correction_types = F.array_compact(
        F.array(F.when(adjusted, ADJUSTMENT), F.when(withdrawn, CASE_WITHDRAWAL))
    )
    return repairs.withColumn("correction", F.explode(correction_types)).select(
        "claim_id",
        "correction",
        F.when(F.col("correction") == ADJUSTMENT, F.col("adjustment")).alias("amount"),
        F.col("resolution_date").alias("corrected_at"),
    )
