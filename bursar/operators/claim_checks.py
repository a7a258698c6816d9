"""Checks on claims and their decision rules: input validation, duplicates, payment reconciliation and thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.claim_rules import (
    APPROVED,
    MAX_CLAIMS,
    PROCESSED,
    claim_fraud_flag,
    is_frequent_claimant,
    is_near_coverage_limit,
    is_recent_claim,
    rejection_reason,
)
from bursar.functions.dates import month_start
from bursar.functions.money import total, sum_or_zero
from bursar.functions.nulls import count_or_zero, is_true
from bursar.operators.claim_decisions import (
    aggregate_payments_by_claim,
    with_has_entry_flag,
    with_rule_inputs,
)
from bursar.operators.flows import filter_non_null_customer
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, with_membership
from bursar.scale.running import with_running_aggregates


def claim_input_issues(
    claims: DataFrame, policies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per claim and null or unknown input. The decision rules do not catch these issues."""
    with_policy = lookup_join(
        claims, policies.withColumn("has_policy", F.lit(True)), ["policy_id"]
    )
    enriched = with_membership(
        with_policy,
        customers,
        "customer_id",
        "has_customer",
        HotKeys(claims, "customer_id"),
    )
    has_policy = is_true("has_policy")
    checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_policy": F.col("policy_id").isNull(),
        "null_amount": F.col("claim_amount").isNull(),
        "null_date": F.col("claim_date").isNull(),
        "unknown_customer": F.col("customer_id").isNotNull() & ~F.col("has_customer"),
        "unknown_policy": F.col("policy_id").isNotNull() & ~has_policy,
        "null_cover": has_policy & F.col("insured_amount").isNull(),
        "null_policy_status": has_policy & F.col("policy_status").isNull(),
    }
    issues = F.array_compact(
        F.array(*[F.when(condition, issue) for issue, condition in checks.items()])
    )
    return enriched.select("claim_id", F.explode(issues).alias("issue"), "claim_amount")


def frequent_claimants(
    claims: DataFrame, as_of: date, max_claims: int = MAX_CLAIMS
) -> DataFrame:
    """Return customers with more than `max_claims` lifetime claims, and whether the one-year rule also flags them."""
    return (
        filter_non_null_customer(claims)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("lifetime_claims"),
            F.count_if(is_recent_claim(as_of)).alias("recent_claims"),
            total("claim_amount").alias("claimed_total"),
        )
        .filter(is_frequent_claimant(F.col("lifetime_claims"), max_claims))
        .withColumn(
            "still_flagged", is_frequent_claimant(F.col("recent_claims"), max_claims)
        )
        .select(
            "customer_id",
            "lifetime_claims",
            "recent_claims",
            "still_flagged",
            "claimed_total",
        )
    )


def claim_frequency_at_filing(claims: DataFrame, as_of: date) -> DataFrame:
    """Evaluate the frequency rule for each claim, both on its filing date and on `as_of`."""
    day_keys = ["customer_id", "claim_date"]
    filed = claims.select("claim_id", *day_keys).dropna(subset=day_keys)
    date_window = Window.partitionBy("customer_id").orderBy(F.unix_date("claim_date"))
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans_leap_day = F.datediff("claim_date", F.add_months("claim_date", -12)) == 366
    rolling_count = F.when(
        spans_leap_day, F.sum("count").over(date_window.rangeBetween(-366, 0))
    ).otherwise(F.sum("count").over(date_window.rangeBetween(-365, 0)))
    recent_count = F.sum(F.when(is_recent_claim(as_of), F.col("count"))).over(
        unbounded_window
    )
    daily_counts = filed.groupBy(day_keys).count()
    frequencies = daily_counts.select(
        *day_keys, rolling_count.alias("claims_in_year"), recent_count.alias("recent")
    )
    return lookup_join(filed, frequencies, day_keys, "inner").select(
        *filed.columns,
        "claims_in_year",
        is_frequent_claimant(F.col("claims_in_year")).alias("frequent_at_filing"),
        is_frequent_claimant(F.col("recent")).alias("frequent_today"),
    )


def resubmitted_claims(
    claims: DataFrame, payments: DataFrame, max_days: int = 30
) -> DataFrame:
    """Return claims filed within `max_days` of the previous claim with the same customer, policy and amount."""
    match_keys = ["customer_id", "policy_id", "claim_amount"]
    complete_claims = claims.select("claim_id", "claim_date", *match_keys).dropna()
    aggregates = {"previous": (F.max, F.struct("claim_date", "claim_id", "paid"))}
    with_paid = with_has_entry_flag(complete_claims, payments, "paid")
    return (
        with_running_aggregates(
            with_paid,
            HotKeys(complete_claims, *match_keys),
            "claim_date",
            "claim_id",
            aggregates,
        )
        .select(
            "claim_id",
            F.col("previous.claim_id").alias("previous_claim_id"),
            "customer_id",
            "claim_amount",
            F.datediff("claim_date", "previous.claim_date").alias("days_apart"),
            (F.col("paid") & F.col("previous.paid")).alias("both_paid"),
        )
        .filter(F.col("days_apart") <= max_days)
    )


def payment_reconciliation(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile payments against claims, returning each mismatched claim id with its first failed check."""
    payable = is_true(F.col("status").isin(APPROVED, PROCESSED))
    payment_count = F.col("payment_count")
    finding = (
        F.when(F.col("recorded").isNull(), "unknown_claim")
        .when(payment_count.isNotNull() & ~payable, "not_payable")
        .when(payment_count.isNull() & payable, "unpaid")
        .when(payment_count > 1, "paid_repeatedly")
        .when(
            (payment_count == 1)
            & ~F.col("paid_total").eqNullSafe(F.col("claim_amount")),
            "wrong_amount",
        )
    )
    return (
        claims.withColumn("recorded", F.lit(True))
        .join(aggregate_payments_by_claim(payments), "claim_id", "full")
        .select(
            "claim_id",
            finding.alias("finding"),
            "claim_amount",
            count_or_zero("payment_count"),
            "paid_total",
        )
        .filter(F.col("finding").isNotNull())
    )


def unchecked_claim_leakage(
    claims: DataFrame, policies: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cost of paying and flagging every claim versus applying the rules, by filing month and verdict."""
    rejected = rejection_reason().isNotNull()
    return (
        with_rule_inputs(claims, policies, as_of)
        .groupBy(
            month_start("claim_date").alias("claim_month"),
            F.coalesce(rejection_reason(), F.lit("approved")).alias("verdict"),
        )
        .agg(
            F.count("*").alias("claim_count"),
            sum_or_zero("claim_amount").alias("unchecked_paid"),
            sum_or_zero(F.when(rejected, F.col("claim_amount"))).alias("overpaid"),
            F.count_if(~claim_fraud_flag()).alias("needless_cases"),
        )
    )


def claim_fraud_threshold_sweep(
    claims: DataFrame,
    policies: DataFrame,
    cases: DataFrame,
    as_of: date,
    claim_limits: Sequence[int] = (1, 2, 3, 4, 5, 6),
    cover_percents: Sequence[int] = (50, 60, 70, 80, 90, 100),
) -> DataFrame:
    """Compute the fraud rule's alert volume and agreement with recorded cases for each pair of thresholds.

    Claims are pre-aggregated into the few buckets that the thresholds can distinguish, and each pair
    is evaluated against those buckets.
    """
    exceeded = [
        F.when(is_near_coverage_limit(Decimal(percent) / 100), percent)
        for percent in cover_percents
    ]
    buckets = (
        with_has_entry_flag(
            with_rule_inputs(claims, policies, as_of), cases, "has_case"
        )
        .groupBy(
            F.least("recent_claims", F.lit(max(claim_limits) + 1)).alias(
                "recent_claims"
            ),
            F.array_max(F.array(*exceeded)).alias("percent_exceeded"),
        )
        .agg(
            F.count("*").alias("claims"),
            total("claim_amount").alias("amount"),
            F.count_if("has_case").alias("cases"),
        )
    )
    # Add an empty bucket so that every threshold pair gets a row even if there are no claims.
    empty_bucket = claims.sparkSession.range(1).select(
        F.lit(0).alias("claims"), F.lit(0).alias("cases")
    )
    too_frequent = F.col("recent_claims") > F.col("max_claims")
    flagged = is_true(
        too_frequent | (F.col("percent_exceeded") >= F.col("cover_percent"))
    )
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("max_claims", F.explode(F.lit(list(claim_limits))))
        .withColumn("cover_percent", F.explode(F.lit(list(cover_percents))))
        .groupBy("max_claims", "cover_percent")
        .agg(
            F.sum(F.when(flagged, F.col("claims")).otherwise(0)).alias(
                "flagged_claims"
            ),
            sum_or_zero(F.when(flagged, F.col("amount"))).alias("flagged_amount"),
            F.sum(F.when(flagged, F.col("cases")).otherwise(0)).alias(
                "flagged_with_case"
            ),
            F.sum(F.when(flagged, 0).otherwise(F.col("cases"))).alias(
                "missed_with_case"
            ),
        )
    )
