"""Per-customer deposit and withdrawal statistics, and detection of anomalous amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import STATISTICS_MONTHS, is_skewed
from bursar.functions.dates import filter_to_lookback, month_start
from bursar.functions.money import DEPOSIT, WITHDRAWAL, is_transaction_type
from bursar.operators.flows import filter_dated_transactions, filter_non_null_customer
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.scale.medians import compute_medians, compute_trailing_medians

CUSTOMER_TYPE_KEYS = ["customer_id", "transaction_type"]


def is_cash_movement() -> Column:
    """Return whether a transaction is a deposit or withdrawal with a non-null amount."""
    return is_transaction_type(DEPOSIT, WITHDRAWAL) & F.col("amount").isNotNull()


def filter_cash_movements(tx: DataFrame) -> DataFrame:
    """Filter to deposits and withdrawals with a non-null customer and amount."""
    return filter_non_null_customer(tx).filter(is_cash_movement())


def has_skewed_amounts() -> Column:
    """Return whether a `compute_medians` row has a mean far above its median."""
    return is_skewed(F.col("amount_total"), F.col("amount_count"), F.col("median"))


def is_anomalous(factor: int = 2) -> Column:
    """Return whether a row's `amount` exceeds `factor` times its `median`."""
    return F.col("amount") > F.col("median") * factor


def amount_stats_by_type(tx: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Compute each customer's count, sum and exact median, separately for deposits and withdrawals."""
    movements = filter_cash_movements(tx)
    return compute_medians(
        movements,
        CUSTOMER_TYPE_KEYS,
        HotKeys(movements, "customer_id") if hot_keys is None else hot_keys,
    )


def customer_stats(stats_by_type: DataFrame) -> DataFrame:
    """Pivot `amount_stats_by_type` to one row per customer, with means, medians and a skewed withdrawals flag."""
    mean = F.col("amount_total").cast("double") / F.col("amount_count")
    median = F.col("median").cast("double")
    return stats_by_type.groupBy("customer_id").agg(
        F.max(F.when(is_transaction_type(DEPOSIT), mean)).alias("avg_deposit"),
        F.max(F.when(is_transaction_type(DEPOSIT), median)).alias("median_deposit"),
        F.max(F.when(is_transaction_type(WITHDRAWAL), mean)).alias("avg_withdrawal"),
        F.max(F.when(is_transaction_type(WITHDRAWAL), median)).alias(
            "median_withdrawal"
        ),
        F.bool_or(is_transaction_type(WITHDRAWAL) & has_skewed_amounts()).alias(
            "skewed_withdrawals"
        ),
    )


def transaction_stats_lifetime(
    tx: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute each customer's mean and median deposit and withdrawal, and flag skewed withdrawals."""
    return customer_stats(amount_stats_by_type(tx, hot_keys))


def transaction_stats(
    tx: DataFrame,
    as_of: date,
    months: int = STATISTICS_MONTHS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute the `transaction_stats_lifetime` statistics over the lookback window only."""
    return transaction_stats_lifetime(filter_to_lookback(tx, as_of, months), hot_keys)


def anomalous_amounts(
    tx: DataFrame, as_of: date, factor: int = 2, months: int = STATISTICS_MONTHS
) -> DataFrame:
    """Return the lookback window's deposits and withdrawals above `factor` times the customer's median for the type."""
    recent_movements = filter_cash_movements(
        filter_to_lookback(tx, as_of, months)
    ).select("transaction_id", *CUSTOMER_TYPE_KEYS, "amount")
    hot_keys = HotKeys(recent_movements, "customer_id")
    return (
        lookup_join(
            recent_movements,
            amount_stats_by_type(recent_movements, hot_keys).select(
                *CUSTOMER_TYPE_KEYS, "median"
            ),
            CUSTOMER_TYPE_KEYS,
            "inner",
            hot_keys,
        )
        .filter(is_anomalous(factor))
        .select(
            *recent_movements.columns,
            F.col("median").cast("double").alias("median_amount"),
        )
    )


def anomalous_amounts_backfill(
    tx: DataFrame, factor: int = 2, months: int = STATISTICS_MONTHS
) -> DataFrame:
    """Count anomalous amounts per customer, type and month, against the median of the preceding `months` months."""
    monthly_keys = [*CUSTOMER_TYPE_KEYS, "month_start"]
    movements = filter_cash_movements(filter_dated_transactions(tx)).select(
        "transaction_id",
        *CUSTOMER_TYPE_KEYS,
        month_start("transaction_date").alias("month_start"),
        "amount",
    )
    hot_keys = HotKeys(movements, "customer_id")
    baselines = compute_trailing_medians(
        movements, CUSTOMER_TYPE_KEYS, hot_keys, months
    ).drop("amount_total")

    def count_anomalies(customer_filter: Column, join_hot_keys: HotKeys) -> DataFrame:
        joined = lookup_join(
            movements.filter(customer_filter),
            baselines.filter(customer_filter),
            monthly_keys,
            hot=join_hot_keys,
        )
        return joined.groupBy(monthly_keys).agg(
            F.count("*").alias("transaction_count"),
            F.coalesce(F.max("amount_count"), F.lit(0)).alias("baseline_count"),
            F.max("median").cast("double").alias("baseline_median"),
            F.count_if(is_anomalous(factor)).alias("anomaly_count"),
        )

    # Join non-hot customers without salting, so the monthly aggregation reuses the join's partitioning.
    unsalted_counts = count_anomalies(~hot_keys.test, hot_keys.cold())
    return (
        unsalted_counts.unionByName(count_anomalies(hot_keys.test, hot_keys))
        if hot_keys
        else unsalted_counts
    )
