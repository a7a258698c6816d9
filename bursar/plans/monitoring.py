"""Jobs that find suspicious transactions, days and amounts in the ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.bank_rules import LARGE_AMOUNT_THRESHOLD, STATISTICS_MONTHS
from bursar.functions.dates import EXTRACT_DATE
from bursar.operators import amounts, flows, patterns, signals
from bursar.sources.extracts import read_table, read_tables


def transaction_fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions included in the reports' fraud counts, with the signals each one triggers."""
    return signals.transaction_fraud_signals(
        read_table(spark, data_dir, "bank_transactions")
    )


def fraud_signal_counts(
    spark: SparkSession, data_dir: str, *, withdrawals_only: bool = False
) -> DataFrame:
    """Count cross-country transactions, duplicates and self-transfers per customer."""
    return signals.fraud_signal_counts(
        read_table(spark, data_dir, "bank_transactions"), withdrawals_only
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with the same customer, date and amount as another transaction."""
    return signals.duplicate_transactions(
        read_table(spark, data_dir, "bank_transactions")
    )


def cross_location_transactions(
    spark: SparkSession, data_dir: str, *, withdrawals_only: bool = False
) -> DataFrame:
    """Find transactions made on a day when the same customer withdrew money in another country."""
    return signals.cross_location_transactions(
        read_table(spark, data_dir, "bank_transactions"), withdrawals_only
    )


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers that customers sent to themselves."""
    return signals.self_transfers(read_table(spark, data_dir, "bank_transactions"))


def large_flow_days(
    spark: SparkSession, data_dir: str, *, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Find suspicious days: those on which a customer both deposited and withdrew a large amount."""
    return flows.large_flow_days(
        read_table(spark, data_dir, "bank_transactions"), threshold
    )


def transactions_on_large_flow_days(
    spark: SparkSession, data_dir: str, *, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return all transactions that each customer made on their suspicious days."""
    return signals.transactions_on_large_flow_days(
        read_table(spark, data_dir, "bank_transactions"), threshold
    )


def suspicious_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspicious days for every customer."""
    return flows.count_suspicious_days(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    )


def suspicious_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions on suspicious days for every customer."""
    return flows.count_suspicious_transactions(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    )


def rolling_large_flows(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 3,
    threshold: int = LARGE_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Find large inflows and outflows that fall within the same rolling window of `days` days."""
    return patterns.rolling_large_flows(
        read_table(spark, data_dir, "bank_transactions"), days, threshold
    )


def split_deposit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: sequences of deposits that each stay just within the large-amount threshold."""
    return patterns.split_deposit_alerts(
        read_table(spark, data_dir, "bank_transactions")
    )


def round_trip_transfers(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Find transfers where the receiver sent the same amount back within `days` days."""
    return patterns.round_trip_transfers(
        read_table(spark, data_dir, "bank_transactions"), days
    )


def transaction_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = STATISTICS_MONTHS,
) -> DataFrame:
    """Compute each customer's mean and exact median deposit and withdrawal in the reporting window."""
    return amounts.transaction_stats(
        read_table(spark, data_dir, "bank_transactions"), as_of, months
    )


def transaction_stats_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean and exact median deposit and withdrawal over the full history."""
    return amounts.transaction_stats_lifetime(
        read_table(spark, data_dir, "bank_transactions")
    )


def anomalous_amounts(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE, factor: int = 2
) -> DataFrame:
    """Find recent deposits and withdrawals that are far above the customer's median."""
    return amounts.anomalous_amounts(
        read_table(spark, data_dir, "bank_transactions"), as_of, factor
    )


def anomalous_amounts_backfill(
    spark: SparkSession, data_dir: str, *, factor: int = 2
) -> DataFrame:
    """Count anomalous amounts in each past month, using the preceding six months as the baseline."""
    return amounts.anomalous_amounts_backfill(
        read_table(spark, data_dir, "bank_transactions"), factor
    )
