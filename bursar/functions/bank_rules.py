"""Banking rules for customer value tiers and fraud risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bursar.functions.money import TRANSFER, is_transaction_type
from bursar.functions.nulls import is_true

# Labels used in report output.
HIGH_VALUE = "High Value Customer"
MEDIUM_VALUE = "Medium Value Customer"
LOW_VALUE = "Low Value Customer"
HIGH_RISK = "High Risk"
MODERATE_RISK = "Moderate Risk"
LOW_RISK = "Low Risk"

# Totals and individual amounts above this threshold are considered large.
LARGE_AMOUNT_THRESHOLD = 5000
# Amounts between this and LARGE_AMOUNT_THRESHOLD may indicate structuring to stay under the limit.
NEAR_LIMIT_THRESHOLD = 4000

# Lookback window lengths, in months.
ACTIVITY_MONTHS = 12
STATISTICS_MONTHS = 6


def value_tier(balance: Column, high: int = 50000, medium: int = 10000) -> Column:
    """Classify a balance as high (above `high`), medium (`medium` to `high` inclusive) or low (lower or null)."""
    return (
        F.when(balance > high, HIGH_VALUE)
        .when(balance >= medium, MEDIUM_VALUE)
        .otherwise(LOW_VALUE)
    )


def is_large_flow(
    deposits: Column, withdrawals: Column, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> Column:
    """Return whether both deposits and withdrawals exceed `threshold`."""
    return is_true((deposits > threshold) & (withdrawals > threshold))


def is_near_limit(
    lower_bound: int = NEAR_LIMIT_THRESHOLD, upper_bound: int = LARGE_AMOUNT_THRESHOLD
) -> Column:
    """Return whether the amount is in the near-limit range, including both bounds."""
    return F.col("amount").between(lower_bound, upper_bound)


def is_self_transfer() -> Column:
    """Return whether the transaction is a transfer with the same sender and recipient."""
    return is_true(
        is_transaction_type(TRANSFER)
        & (F.col("destination_customer") == F.col("customer_id"))
    )


def is_high_risk(
    max_cross_country: int = 1, max_duplicates: int = 2, max_self_transfers: int = 0
) -> Column:
    """Return whether any of a customer's three fraud signal counts exceeds its threshold."""
    return is_true(
        (F.col("cross_country_withdrawals") > max_cross_country)
        | (F.col("duplicate_transactions") > max_duplicates)
        | (F.col("self_transfers") > max_self_transfers)
    )


def is_skewed(
    amount_total: Column, amount_count: Column, median: Column, factor: int = 2
) -> Column:
    """Return whether the mean exceeds `factor` times the median, avoiding division to keep the comparison exact."""
    return is_true(
        amount_total > (median * factor).cast("decimal(17,3)") * amount_count
    )


def risk_level(has_skewed_withdrawals: Column) -> Column:
    """Classify risk as high if any fraud threshold is exceeded, else moderate if withdrawals are skewed, else low."""
    return _classify_risk(is_high_risk(), has_skewed_withdrawals)


def risk_level_lifetime(
    has_skewed_withdrawals: Column, max_duplicates: int = 2
) -> Column:
    """Classify risk for the lifetime report, where only duplicate transactions make a customer high risk."""
    return _classify_risk(
        F.col("duplicate_transactions") > max_duplicates, has_skewed_withdrawals
    )


def risk_sort_key(level: Column) -> Column:
    """Return a sort key that orders risk levels from highest to lowest."""
    return F.when(level == HIGH_RISK, 0).when(level == MODERATE_RISK, 1).otherwise(2)


def _classify_risk(is_high: Column, is_moderate: Column) -> Column:
    return (
        F.when(is_high, HIGH_RISK).when(is_moderate, MODERATE_RISK).otherwise(LOW_RISK)
    )
