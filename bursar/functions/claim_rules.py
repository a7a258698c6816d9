"""Claim adjudication rules, evaluated on claims joined to their policies.

Rules do not fire on null inputs, so a missing policy, insured amount or claim amount does not block approval.
Use `operators.claim_checks.claim_input_issues` to find these claims and hold them for review.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bursar.functions.dates import shift_months
from bursar.functions.nulls import is_true

# Stored values of policy_status, claims.status and fraud_type.
ACTIVE = "Active"
PENDING = "Pending"
APPROVED = "Approved"
REJECTED = "Rejected"
PROCESSED = "Processed"
POSSIBLE_FRAUD = "Possible Fraud"

# Fraud thresholds for claims per year and the claim-to-coverage ratio. The ratio is a
# Decimal because float rounding would flag some claims that are exactly at the threshold.
MAX_CLAIMS = 3
COVERAGE_RATIO_THRESHOLD = Decimal("0.8")


def is_recent_claim(as_of: date) -> Column:
    """Return whether the claim date is on or after `as_of` minus 12 months, with no upper bound."""
    return F.col("claim_date") >= shift_months(as_of, -12)


def rejection_reason() -> Column:
    """Return the claim's rejection reason, or null if it is not rejected."""
    is_inactive = F.col("policy_status") != ACTIVE
    exceeds_coverage = F.col("claim_amount") > F.col("insured_amount")
    return F.when(is_inactive, "inactive_policy").when(exceeds_coverage, "over_cover")


def claim_status() -> Column:
    """Return APPROVED if the claim has no rejection reason, otherwise REJECTED."""
    return F.when(rejection_reason().isNull(), APPROVED).otherwise(REJECTED)


def is_frequent_claimant(claim_count: Column, max_claims: int = MAX_CLAIMS) -> Column:
    """Return whether the claim count exceeds `max_claims`."""
    return is_true(claim_count > max_claims)


def is_near_coverage_limit(max_ratio: Decimal = COVERAGE_RATIO_THRESHOLD) -> Column:
    """Return whether the claim amount exceeds `max_ratio` times the insured amount."""
    return is_true(F.col("claim_amount") > F.col("insured_amount") * F.lit(max_ratio))


def claim_fraud_flag(
    max_claims: int = MAX_CLAIMS, max_ratio: Decimal = COVERAGE_RATIO_THRESHOLD
) -> Column:
    """Return whether to open a fraud case for the claim. The flag does not affect payment."""
    return is_frequent_claimant(
        F.col("recent_claims"), max_claims
    ) | is_near_coverage_limit(max_ratio)
