"""Read-only jobs that analyze claims, claim payments and the decision rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.dates import EXTRACT_DATE, day_before, shift_months
from bursar.operators import claim_checks, claim_decisions, claim_trends, cover
from bursar.sources.extracts import read_table, read_tables


def claims_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with its policy's cover and status."""
    return claim_decisions.claims_with_policy(
        *read_tables(spark, data_dir, "claims", "policies")
    )


def recent_claim_counts(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Count each claimant's claims in the last year, as defined by the fraud rule."""
    return claim_decisions.recent_claim_count(
        read_table(spark, data_dir, "claims"), as_of
    )


def lifetime_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claimant's lifetime claim count."""
    return claim_decisions.lifetime_claim_count(read_table(spark, data_dir, "claims"))


def frequent_claimants(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find customers with a high lifetime claim count, and report whether the last year alone would flag them."""
    return claim_checks.frequent_claimants(read_table(spark, data_dir, "claims"), as_of)


def claim_frequency_at_filing(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Flag whether each claim's customer was a frequent claimant on the filing date and on the `as_of` date."""
    return claim_checks.claim_frequency_at_filing(
        read_table(spark, data_dir, "claims"), as_of
    )


def claim_input_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unknown customer, policy and amount data on claims that would be approved."""
    return claim_checks.claim_input_issues(
        *read_tables(spark, data_dir, "claims", "policies", "bank_customers")
    )


def resubmitted_claims(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Find claims that duplicate an earlier claim within `days` days, and report whether both were paid."""
    return claim_checks.resubmitted_claims(
        *read_tables(spark, data_dir, "claims", "payments"), days
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that are unpaid, paid more than once, paid without approval or paid the wrong amount."""
    return claim_checks.payment_reconciliation(
        *read_tables(spark, data_dir, "claims", "payments")
    )


def unchecked_claim_leakage(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report the overpayments and unnecessary fraud cases that processing claims without checks would cause."""
    return claim_checks.unchecked_claim_leakage(
        *read_tables(spark, data_dir, "claims", "policies"), as_of
    )


def claim_fraud_threshold_sweep(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Evaluate what the claim fraud rule would flag and miss at alternative thresholds."""
    claims, policies, fraud_cases = read_tables(
        spark, data_dir, "claims", "policies", "fraud_cases"
    )
    return claim_checks.claim_fraud_threshold_sweep(
        claims, policies, fraud_cases, as_of
    )


def policy_cover_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which claims would still be covered if each payment reduced its policy's remaining cover."""
    return cover.compute_policy_cover_depletion(
        *read_tables(spark, data_dir, "claims", "policies")
    )


def claim_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim resolution times in days, by filing month and status."""
    return claim_trends.claim_resolution_times(read_table(spark, data_dir, "claims"))


def open_claim_backlog(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE, months: int = 12
) -> DataFrame:
    """Compute the count, total amount and age of open claims for each day in the lookback window."""
    claims = read_table(spark, data_dir, "claims")
    return claim_trends.open_claim_backlog(
        claims, shift_months(as_of, -months), day_before(as_of)
    )


def claim_payment_triangle(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Build the claims development triangle: payouts by filing month and months since filing."""
    return claim_trends.claim_payment_triangle(
        *read_tables(spark, data_dir, "claims", "payments"), day_before(as_of)
    )
