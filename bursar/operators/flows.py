"""Deposit and withdrawal aggregates per customer and per customer-day.

`daily_flows` is the usual first step of the other operators. Hot customer keys are pre-aggregated before
the shuffle. Each customer ends up with at most one row per calendar day, so window partitions stay small.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    ACTIVITY_MONTHS,
    LARGE_AMOUNT_THRESHOLD,
    is_large_flow,
)
from bursar.functions.dates import filter_to_lookback
from bursar.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    amount_for_type,
    signed_amount,
    total,
)
from bursar.functions.nulls import count_or_zero
from bursar.scale.groups import needs_repartition
from bursar.scale.hot_keys import HotKeys
from bursar.scale.sizing import repartition_by_size

CUSTOMER_DAY_KEY = ["customer_id", "transaction_date"]


class SharedLedger(NamedTuple):
    """A ledger with precomputed hot keys, for reuse across operators.

    Attributes:
        rows: Transactions with a non-null customer ID.
        hot: Hot keys of `rows`, with the customer ID as the first key column.
        aside: The subset of `rows` that belongs to hot customers.
    """

    rows: DataFrame
    hot: HotKeys
    aside: DataFrame


def filter_non_null_customer(tx: DataFrame) -> DataFrame:
    """Return rows with a non-null customer ID, whether or not that customer exists."""
    return tx.filter(F.col("customer_id").isNotNull())


def filter_dated_transactions(tx: DataFrame) -> DataFrame:
    """Return transactions with a non-null customer ID and date."""
    return filter_non_null_customer(tx).filter(F.col("transaction_date").isNotNull())


def daily_flows(
    tx: DataFrame | SharedLedger, other_types: int | None = None
) -> DataFrame:
    """Count, deposits, withdrawals and net change per customer and date; undated rows form one more "day".

    A sum is null if no amount went into it. With `other_types=0`, rows of other types go in as zeros.
    A large ledger is spread by customer over tasks of a fixed size, which later steps per customer keep.
    A `SharedLedger` spares the two scans that find the hot customers and their rows.
    """
    amount_exprs = {
        "daily_deposits": amount_for_type(DEPOSIT, other_types),
        "daily_withdrawals": amount_for_type(WITHDRAWAL, other_types),
        "net_change": signed_amount(),
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        count_expr = F.coalesce(F.sum("transaction_count"), F.lit(0)).alias(
            "transaction_count"
        )
        return df.groupBy(CUSTOMER_DAY_KEY).agg(
            count_expr, *[total(name).alias(name) for name in amount_exprs]
        )

    if isinstance(tx, SharedLedger):
        tx, hot_keys, hot_source = tx.rows, tx.hot.first(1), tx.aside
    else:
        tx = hot_source = filter_non_null_customer(tx)
        hot_keys = HotKeys(tx, "customer_id")
    metrics = {"transaction_count": F.lit(1), **amount_exprs}
    flows = tx.withColumns(metrics).select(*CUSTOMER_DAY_KEY, *metrics)
    if not needs_repartition(tx, hot_keys):
        return aggregate_daily(flows)
    if hot_keys:
        flows = flows.filter(~hot_keys.test).unionByName(
            aggregate_daily(hot_source.filter(hot_keys.test).withColumns(metrics))
        )
    return aggregate_daily(
        repartition_by_size(flows, hot_keys.row_count, "customer_id")
    )


def is_large_flow_day(threshold: int = LARGE_AMOUNT_THRESHOLD) -> Column:
    """Return a predicate for dated `daily_flows` rows whose deposits and withdrawals both exceed `threshold`."""
    exceeds_threshold = is_large_flow(
        F.col("daily_deposits"), F.col("daily_withdrawals"), threshold
    )
    return F.col("transaction_date").isNotNull() & exceeds_threshold


def large_flow_days(
    tx: DataFrame, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the customer-days whose deposit and withdrawal totals both exceed `threshold`."""
    return (
        daily_flows(tx)
        .filter(is_large_flow_day(threshold))
        .select(
            *CUSTOMER_DAY_KEY,
            "daily_deposits",
            "daily_withdrawals",
            "transaction_count",
        )
    )


def count_suspicious_days(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Count the large-flow days for every customer."""
    return _count_per_customer(
        customers, large_flow_days(tx), F.count("*"), "suspicious_days"
    )


def count_suspicious_transactions(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Count every customer's transactions, of any type, on their large-flow days."""
    return _count_per_customer(
        customers,
        large_flow_days(tx),
        F.sum("transaction_count"),
        "suspicious_transactions",
    )


def transaction_summary(
    tx: DataFrame, as_of: date, months: int = ACTIVITY_MONTHS
) -> DataFrame:
    """Return totals and counts per customer active in the lookback window; unused transaction types total 0."""
    return _aggregate_customer_totals(
        filter_to_lookback(tx, as_of, months), other_types=0
    )


def transaction_totals_lifetime(tx: DataFrame) -> DataFrame:
    """Return all-time totals and counts per customer; unused transaction types have a null total."""
    return _aggregate_customer_totals(tx, other_types=None)


def account_balance(tx: DataFrame) -> DataFrame:
    """Compute each customer's balance over the full ledger, starting at zero; null if they have no amounts."""
    return (
        filter_non_null_customer(tx)
        .groupBy("customer_id")
        .agg(total(signed_amount()).alias("final_balance"))
    )


def _aggregate_customer_totals(tx: DataFrame, other_types: int | None) -> DataFrame:
    return (
        filter_non_null_customer(tx)
        .groupBy("customer_id")
        .agg(
            total(amount_for_type(DEPOSIT, other_types)).alias("total_deposits"),
            total(amount_for_type(WITHDRAWAL, other_types)).alias("total_withdrawals"),
            F.count("*").alias("transaction_count"),
        )
    )


def _count_per_customer(
    customers: DataFrame, customer_days: DataFrame, count_expr: Column, output_col: str
) -> DataFrame:
    counts = customer_days.groupBy("customer_id").agg(count_expr.alias(output_col))
    return customers.join(counts, "customer_id", "left").select(
        "customer_id", count_or_zero(output_col)
    )
