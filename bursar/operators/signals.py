"""Transaction-level fraud signals.

Three of the four signals compare a transaction with others for the same customer and date. They are
derived from daily aggregates, which avoids a self-join. A null customer, date, amount or location
never counts as a match or a mismatch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    LARGE_AMOUNT_THRESHOLD,
    is_large_flow,
    is_self_transfer,
)
from bursar.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    amount_for_type,
    is_transaction_type,
)
from bursar.functions.nulls import is_true
from bursar.operators.flows import CUSTOMER_DAY_KEY, filter_non_null_customer
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys

SIGNALS = ("is_duplicate", "is_cross_country", "is_self_transfer", "on_large_flow_day")

# Maps each of the three counts that determine a customer's risk level to the signal it counts.
FRAUD_COUNTS = {
    "cross_country_withdrawals": "is_cross_country",
    "duplicate_transactions": "is_duplicate",
    "self_transfers": "is_self_transfer",
}


def find_hot_activity_keys(tx: DataFrame) -> HotKeys:
    """Detect hot keys at the customer, customer-day and customer-day-amount levels."""
    return HotKeys(tx, *CUSTOMER_DAY_KEY, "amount")


def with_signals(
    tx: DataFrame,
    withdrawals_only: bool = False,
    threshold: int = LARGE_AMOUNT_THRESHOLD,
    *,
    hot: HotKeys | None = None,
    customer_totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add four non-null boolean signal columns, computing any `customer_totals` in the same shuffle.

    - `is_duplicate`: another transaction has the same customer, date and amount, regardless of type.
    - `is_cross_country`: the customer made a withdrawal at another location that day. The row itself
      can be of any type, unless `withdrawals_only` is set.
    - `is_self_transfer`: a transfer with the same sender and recipient.
    - `on_large_flow_day`: the day's deposit and withdrawal totals both exceed `threshold`.
    """
    location = F.col("location")
    withdrawal_location = F.when(is_transaction_type(WITHDRAWAL), location)
    aggregates_by_level = {
        "customer_id": customer_totals or {},
        "transaction_date": {
            # A location differs from some withdrawal location if and only if it differs from the min or the max.
            "least_location": F.min(withdrawal_location),
            "greatest_location": F.max(withdrawal_location),
            "deposits": F.sum(amount_for_type(DEPOSIT)),
            "withdrawals": F.sum(amount_for_type(WITHDRAWAL)),
        },
        "amount": {"same_amount": F.count("amount")},
    }
    has_customer_and_date = (
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
    )
    row_location = withdrawal_location if withdrawals_only else location
    location_differs = (row_location != F.col("least_location")) | (
        row_location != F.col("greatest_location")
    )
    return with_group_totals(
        tx, find_hot_activity_keys(tx) if hot is None else hot, aggregates_by_level
    ).select(
        *tx.columns,
        *aggregates_by_level["customer_id"],
        is_true(has_customer_and_date & (F.col("same_amount") > 1)).alias(
            "is_duplicate"
        ),
        is_true(has_customer_and_date & location_differs).alias("is_cross_country"),
        is_self_transfer().alias("is_self_transfer"),
        (
            has_customer_and_date
            & is_large_flow(F.col("deposits"), F.col("withdrawals"), threshold)
        ).alias("on_large_flow_day"),
    )


def has_any_signal() -> Column:
    """Return a predicate that is true when at least one of the four signals is set."""
    return F.greatest(*SIGNALS)


def build_fraud_count_aggregates() -> list[Column]:
    """Build the aggregate expressions that compute the three fraud counts from the signal columns."""
    return [
        F.count_if(signal_col).alias(count_col)
        for count_col, signal_col in FRAUD_COUNTS.items()
    ]


def transaction_fraud_signals(tx: DataFrame) -> DataFrame:
    """Return transactions with at least one fraud signal."""
    return (
        with_signals(tx)
        .filter(has_any_signal())
        .select("transaction_id", *CUSTOMER_DAY_KEY, *SIGNALS)
    )


def fraud_signal_counts(
    tx: DataFrame, withdrawals_only: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the three lifetime fraud counts for each customer with transactions."""
    return (
        with_signals(filter_non_null_customer(tx), withdrawals_only, hot=hot)
        .groupBy("customer_id")
        .agg(*build_fraud_count_aggregates())
    )


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Return all transactions that share a customer, date and amount with another transaction."""
    return with_signals(tx).filter("is_duplicate").select(tx.columns)


def cross_location_transactions(
    tx: DataFrame, withdrawals_only: bool = False
) -> DataFrame:
    """Return transactions whose customer made a withdrawal at another location on the same day."""
    return (
        with_signals(tx, withdrawals_only).filter("is_cross_country").select(tx.columns)
    )


def self_transfers(tx: DataFrame) -> DataFrame:
    """Return transfers with the same sender and recipient."""
    return tx.filter(is_self_transfer())


def transactions_on_large_flow_days(
    tx: DataFrame, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return all transactions, of any type, on each customer's large-flow days."""
    return (
        with_signals(tx, threshold=threshold)
        .filter("on_large_flow_day")
        .select(tx.columns)
    )
