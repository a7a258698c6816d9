"""Claim decisions and the rows they produce for the claim, payment and fraud case tables.

No decision depends on the output of another, so deciding claims in one batch gives the same result
as deciding them one at a time, in any order.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.claim_rules import (
    APPROVED,
    PENDING,
    POSSIBLE_FRAUD,
    PROCESSED,
    claim_fraud_flag,
    claim_status,
    is_frequent_claimant,
    is_near_coverage_limit,
    is_recent_claim,
    rejection_reason,
)
from bursar.functions.dates import timestamp_ntz_literal
from bursar.functions.money import total
from bursar.functions.nulls import count_or_zero
from bursar.operators.flows import filter_non_null_customer
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, prefilter_by_keys
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize

# Rule inputs, stored with each rule-based decision for auditing.
RULE_INPUT_COLUMNS = {
    "insured_amount": "decimal(10,2)",
    "policy_status": "string",
    "recent_claims": "bigint",
}


def select_claims(claims: DataFrame, claim_ids: DataFrame | None) -> DataFrame:
    """Filter claims to `claim_ids`, or return all claims if it is None. Duplicate and unknown ids are ignored."""
    if claim_ids is None:
        return claims
    return claims.join(claim_ids.select("claim_id").distinct(), "claim_id", "left_semi")


def claims_with_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the policy's insured amount and status to each claim. Both are null if no policy matches."""
    return lookup_join(claims, policies, ["policy_id"]).select(
        *claims.columns, "insured_amount", "policy_status"
    )


def recent_claim_count(claims: DataFrame, as_of: date) -> DataFrame:
    """Count each customer's claims since one year before `as_of`, including rejected and future-dated claims."""
    recent = filter_non_null_customer(claims).filter(is_recent_claim(as_of))
    return recent.groupBy("customer_id").agg(F.count("*").alias("recent_claims"))


def lifetime_claim_count(claims: DataFrame) -> DataFrame:
    """Count each customer's lifetime claims."""
    return (
        filter_non_null_customer(claims)
        .groupBy("customer_id")
        .agg(F.count("*").alias("lifetime_claims"))
    )


def with_rule_inputs(
    claims: DataFrame,
    policies: DataFrame,
    as_of: date,
    claim_ids: DataFrame | None = None,
) -> DataFrame:
    """Add the rule inputs to the selected claims. Unselected claims still count towards `recent_claims`.

    For a small selection, only the matching policies and the matching customers' claims are shuffled.
    """
    selected = claims
    if claim_ids is not None:
        selected = materialize(select_claims(claims, claim_ids))
        claims = prefilter_by_keys(claims, selected, "customer_id")
        policies = prefilter_by_keys(policies, selected, "policy_id")
    return with_policy_and_count(selected, policies, recent_claim_count(claims, as_of))


def with_policy_and_count(
    claims: DataFrame, policies: DataFrame, recent_counts: DataFrame
) -> DataFrame:
    """Add `RULE_INPUT_COLUMNS` by joining claims to their policies and to the output of `recent_claim_count`."""
    hot_keys = HotKeys(claims, "customer_id")
    joined = lookup_join(
        claims_with_policy(claims, policies), recent_counts, hot_keys.keys, hot=hot_keys
    )
    return joined.select(
        *claims.columns,
        "insured_amount",
        "policy_status",
        count_or_zero("recent_claims"),
    )


def decide_claims(
    claims: DataFrame,
    policies: DataFrame,
    now: datetime,
    claim_ids: DataFrame | None = None,
) -> DataFrame:
    """Approve or reject the selected claims, regardless of their current status, and flag suspected fraud."""
    return apply_decision_rules(
        with_rule_inputs(claims, policies, now.date(), claim_ids), now
    )


def apply_decision_rules(claims: DataFrame, now: datetime) -> DataFrame:
    """Apply the decision rules to claims that already have `RULE_INPUT_COLUMNS`.

    Each output row is the claim with its new `status` and `resolution_date`, plus `old_status`, `pay`,
    `open_fraud_case` and the rule inputs.
    """
    return claims.withColumns(
        {
            "status": claim_status(),
            "resolution_date": timestamp_ntz_literal(now),
            "old_status": F.col("status"),
            "pay": claim_status() == APPROVED,
            "open_fraud_case": claim_fraud_flag(),
        }
    )


def decide_claims_unchecked(
    claims: DataFrame, now: datetime, claim_ids: DataFrame | None = None
) -> DataFrame:
    """Return baseline decisions that skip all checks: every selected claim is processed, paid and flagged for fraud."""
    return select_claims(claims, claim_ids).withColumns(
        {
            **{
                name: F.lit(None).cast(data_type)
                for name, data_type in RULE_INPUT_COLUMNS.items()
            },
            "status": F.lit(PROCESSED),
            "resolution_date": timestamp_ntz_literal(now),
            "old_status": F.col("status"),
            "pay": F.lit(True),
            "open_fraud_case": F.lit(True),
        }
    )


def decided_claims(decisions: DataFrame) -> DataFrame:
    """Conform decisions to the `claims` table schema."""
    return TABLES["claims"].conform(decisions)


def apply_claim_status(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full claims table with the decisions upserted. Claims without a decision are unchanged."""
    return claims.join(decisions, "claim_id", "left_anti").unionByName(
        decided_claims(decisions)
    )


def changed_claims(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming claims that are new or differ from the stored ones, ready to upsert.

    An incoming record may predate a decision, so a stored claim that is no longer pending keeps its
    status and resolution time.
    """
    decision_columns = ("status", "resolution_date")
    resolved = F.col("stored.status") != PENDING
    return (
        incoming.join(
            stored.select("claim_id", F.struct(*incoming.columns).alias("stored")),
            "claim_id",
            "left",
        )
        .withColumns(
            {
                name: F.when(resolved, F.col("stored")[name]).otherwise(F.col(name))
                for name in decision_columns
            }
        )
        .filter(~F.struct(*incoming.columns).eqNullSafe(F.col("stored")))
        .drop("stored")
    )


def claim_payments(decisions: DataFrame) -> DataFrame:
    """Build one payment for the full claim amount for each decision with `pay` set."""
    renames = {"resolution_date": "payment_date", "claim_amount": "amount_payment"}
    return TABLES["payments"].conform(
        decisions.filter("pay").withColumnsRenamed(renames)
    )


def claim_fraud_cases(decisions: DataFrame) -> DataFrame:
    """Build one fraud case for each flagged decision."""
    case_columns = {
        "fraud_type": F.lit(POSSIBLE_FRAUD),
        "detection_date": F.col("resolution_date"),
    }
    return TABLES["fraud_cases"].conform(
        decisions.filter("open_fraud_case").withColumns(case_columns)
    )


def with_has_entry_flag(
    claims: DataFrame, entries: DataFrame, flag_name: str
) -> DataFrame:
    """Add a boolean column `flag_name` that is true if the claim has at least one payment or case in `entries`."""
    flags = entries.select("claim_id").distinct().withColumn(flag_name, F.lit(True))
    return claims.join(flags, "claim_id", "left").withColumn(
        flag_name, F.col(flag_name).isNotNull()
    )


def with_unposted_flags(
    decisions: DataFrame, payments: DataFrame, cases: DataFrame
) -> DataFrame:
    """Add `new_payment` and `new_case`, true if the decision requires a payment or case that does not exist yet."""
    with_flags = with_has_entry_flag(
        with_has_entry_flag(decisions, payments, "paid"), cases, "has_case"
    )
    return with_flags.select(
        *decisions.columns,
        (F.col("pay") & ~F.col("paid")).alias("new_payment"),
        (F.col("open_fraud_case") & ~F.col("has_case")).alias("new_case"),
    )


def unposted_claim_entries(
    decisions: DataFrame, payments: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return one row for each payment or fraud case that posting the decisions would insert."""
    entry_types = F.array(
        F.when(F.col("new_payment"), "Payment"),
        F.when(F.col("new_case"), POSSIBLE_FRAUD),
    )
    return (
        with_unposted_flags(decisions, payments, cases)
        .withColumn("entry_type", F.explode(F.array_compact(entry_types)))
        .select(
            "claim_id",
            "entry_type",
            "customer_id",
            "policy_id",
            F.when(F.col("entry_type") == "Payment", F.col("claim_amount")).alias(
                "amount"
            ),
            F.col("resolution_date").alias("entry_time"),
        )
    )


def claim_audit_log(decisions: DataFrame) -> DataFrame:
    """Build one audit row per rule-based decision, with its rejection reason and fraud flag reasons."""
    frequent = is_frequent_claimant(F.col("recent_claims"))
    reasons = F.concat_ws(
        ",", F.when(frequent, "frequency"), F.when(is_near_coverage_limit(), "amount")
    )
    return decisions.select(
        "claim_id",
        "old_status",
        F.col("status").alias("new_status"),
        rejection_reason().alias("rejection_reason"),
        F.when(F.col("open_fraud_case"), reasons).alias("fraud_reasons"),
        F.col("resolution_date").alias("logged_at"),
    )


def aggregate_payments_by_claim(payments: DataFrame) -> DataFrame:
    """Return the payment count and total for each claim id."""
    return (
        payments.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("payment_count"),
            total("amount_payment").alias("paid_total"),
        )
    )


def with_payment_and_case_totals(
    claims: DataFrame, payments: DataFrame, cases: DataFrame
) -> DataFrame:
    """Add each claim's `payment_count`, `paid_total` and `case_count`."""
    case_counts = cases.groupBy("claim_id").agg(F.count("*").alias("case_count"))
    return (
        claims.join(aggregate_payments_by_claim(payments), "claim_id", "left")
        .join(case_counts, "claim_id", "left")
        .select(
            *claims.columns,
            count_or_zero("payment_count"),
            "paid_total",
            count_or_zero("case_count"),
        )
    )
