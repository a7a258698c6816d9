"""Model training and scoring jobs. Supervised models train on older rows and score newer ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.bank_rules import STATISTICS_MONTHS
from bursar.functions.dates import (
    EXTRACT_DATE,
    day_before,
    lookback_start,
    shift_months,
)
from bursar.models import claims, customers, forecast, outliers, transactions
from bursar.sources.extracts import read_table, read_tables


def suspicious_transaction_model(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict the probability that an analyst would flag each transaction from the last six months."""
    tables = read_tables(
        spark,
        data_dir,
        "bank_transactions",
        "bank_customers",
        "suspicious_transactions",
    )
    return transactions.suspicious_transaction_scores(
        *tables, lookback_start(as_of, STATISTICS_MONTHS)
    )


def transaction_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction's amount, location and timing deviate from the customer's baseline."""
    return outliers.transaction_outlier_scores(
        *read_tables(spark, data_dir, "bank_transactions", "bank_customers")
    )


def claim_fraud_model(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict the probability that each claim from the last year results in a fraud case."""
    tables = read_tables(spark, data_dir, "claims", "policies", "fraud_cases")
    return claims.claim_fraud_scores(*tables, shift_months(as_of, -12))


def customer_score_model(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Predict every customer's evaluation score from their account activity."""
    tables = read_tables(
        spark, data_dir, "bank_customers", "bank_transactions", "evaluates"
    )
    return customers.customer_score_predictions(
        *tables, lookback_start(as_of, STATISTICS_MONTHS)
    )


def customer_activity_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE, segments: int = 5
) -> DataFrame:
    """Cluster the customers active in the last year into segments with similar activity."""
    return customers.customer_activity_segments(
        read_table(spark, data_dir, "bank_transactions"), as_of, segments
    )


def withdrawal_volume_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return forecast and actual daily withdrawals per country for the month before `as_of`.

    That month is held out from training, so setting `as_of` one month ahead forecasts the coming month.
    """
    tx = read_table(spark, data_dir, "bank_transactions")
    return forecast.withdrawal_volume_forecast(
        tx, lookback_start(as_of, 1), day_before(as_of)
    )
