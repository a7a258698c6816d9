"""Customer activity jobs: reports, rankings, totals and summary tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.bank_rules import ACTIVITY_MONTHS, LARGE_AMOUNT_THRESHOLD
from bursar.functions.dates import EXTRACT_DATE, filter_to_lookback
from bursar.operators import activity, flows
from bursar.sources.extracts import read_table, read_tables
from bursar.sources.parallel import run_in_parallel
from bursar.sources.scratch import scratch_scope
from bursar.sources.warehouse import Warehouse


def customer_activity_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each customer's cash flows over the last year, lifetime balance, value tier and suspicious days."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    report = activity.customer_activity_report(customers, tx, as_of)
    return Warehouse(spark, warehouse).publish("customer_activity_report", report)


def customer_activity_report_lifetime(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the lifetime activity report, counting transactions on suspicious days."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    report = activity.customer_activity_report_lifetime(customers, tx)
    return Warehouse(spark, warehouse).publish(
        "customer_activity_report_lifetime", report
    )


@scratch_scope()
def summary_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the `as_of` partition of `transaction_stats` and `transaction_summary` from the ledger.

    Customers whose totals overflow the column types go to `summary_overflow`. Other partitions are preserved.
    """
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    with Warehouse(spark, warehouse).run() as run:
        totals = activity.customer_summaries(customers, tx, as_of)
        summaries = run.replace_partitions(
            "customer_summaries", totals, "summary_date", [as_of]
        )
        stats, summary = activity.build_summary_tables(summaries, as_of)
        overflow_rows = summaries.filter("NOT fits")
        run_in_parallel(
            spark,
            lambda: run.replace_partitions(
                "transaction_stats", stats, "last_updated", [as_of]
            ),
            lambda: run.replace_partitions(
                "transaction_summary", summary, "summary_date", [as_of]
            ),
            lambda: run.replace_partitions(
                "summary_overflow", overflow_rows, "summary_date", [as_of]
            ),
        )
    return summaries


def top_customers_by_flow(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE, k: int = 10
) -> DataFrame:
    """Return the top `k` customers by deposits and by withdrawals over the last year."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return activity.top_customers_by_flow(customers, tx, as_of, k=k)


def most_active_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rank active customers by transaction count over the last year."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return activity.most_active_customers(customers, tx, as_of)


def vip_high_value_activity(
    spark: SparkSession, data_dir: str, *, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Compare the share of high-value activity for VIP and non-VIP customers."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return activity.vip_high_value_activity(customers, tx, threshold)


def segment_activity_cube(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the last year's totals for every combination of country, account type and VIP flag, with subtotals."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return activity.segment_activity_cube(customers, tx, as_of)


def recent_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Return transactions in the reporting window, including post-dated ones."""
    return filter_to_lookback(
        read_table(spark, data_dir, "bank_transactions"), as_of, months
    )


def transaction_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Each active customer's deposits, withdrawals and number of transactions in the reporting window."""
    return flows.transaction_summary(
        read_table(spark, data_dir, "bank_transactions"), as_of, months
    )


def transaction_totals_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's deposits, withdrawals and number of transactions over all history."""
    return flows.transaction_totals_lifetime(
        read_table(spark, data_dir, "bank_transactions")
    )
