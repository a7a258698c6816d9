"""Jobs that compute approximate results from sketches, within stated error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.dates import EXTRACT_DATE
from bursar.operators import estimates
from bursar.sources.extracts import read_table


def approx_customer_medians(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute six-month amount statistics per customer and type, with medians within 1% rank error."""
    return estimates.approx_customer_medians(
        read_table(spark, data_dir, "bank_transactions"), as_of
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles by type and country, within 0.2% rank error, alongside the large-amount threshold."""
    return estimates.approx_amount_quantiles(
        read_table(spark, data_dir, "bank_transactions")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's active customer count over trailing 1-, 30- and 365-day windows, within 5%."""
    return estimates.approx_active_customers(
        read_table(spark, data_dir, "bank_transactions")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with more than about 0.3% of a month's transactions."""
    return estimates.approx_heavy_customers(
        read_table(spark, data_dir, "bank_transactions")
    )
