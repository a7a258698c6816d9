"""Monetary amounts and aggregates. Amounts use exact decimals; only means and medians are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types used by the business rules. Matching is case- and whitespace-sensitive.
DEPOSIT = "Deposit"
WITHDRAWAL = "Withdrawal"
TRANSFER = "Transfer"

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"


def is_transaction_type(*transaction_types: str) -> Column:
    """Return whether the transaction has one of the given types."""
    return F.col("transaction_type").isin(*transaction_types)


def amount_for_type(transaction_type: str, default: int | None = None) -> Column:
    """Return the amount for transactions of the given type, otherwise `default`."""
    return F.when(is_transaction_type(transaction_type), F.col("amount")).otherwise(
        default
    )


def signed_amount() -> Column:
    """Return the customer's balance change: deposits are credits, and all other types (including null) are debits.

    A transfer debits the sender but does not credit the recipient.
    """
    return F.when(is_transaction_type(DEPOSIT), F.col("amount")).otherwise(
        -F.col("amount")
    )


def coalesce_total(amount: Column | str) -> Column:
    """Cast an amount to TOTAL_TYPE, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_total(F.sum(amount))


def log_magnitude(amount: Column | str) -> Column:
    """Return `log1p(abs(amount))`, the scale on which models compare amounts."""
    return F.log1p(F.abs(amount).cast("double"))
