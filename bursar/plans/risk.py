"""Customer risk jobs: fraud reports, the review queue and investigation datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.bank_rules import ACTIVITY_MONTHS
from bursar.functions.dates import EXTRACT_DATE, shift_months
from bursar.operators import investigation, risk
from bursar.sources.extracts import read_tables
from bursar.sources.scratch import scratch_scope
from bursar.sources.warehouse import Warehouse


@scratch_scope()
def fraud_risk_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    closing_only: bool = False,
    withdrawals_only: bool = False,
    by_severity: bool = False,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish a sorted report of each customer's recent amount statistics, latest balances, fraud counts and risk level."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    report = risk.fraud_risk_report(
        customers, tx, as_of, closing_only, withdrawals_only, by_severity
    )
    published_report = Warehouse(spark, warehouse).publish("fraud_risk_report", report)
    # Spark does not preserve file order on read. The sort is lazy, so it only runs if the caller triggers an action.
    return risk.order_risk_report(published_report, by_severity)


@scratch_scope()
def fraud_risk_report_lifetime(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the full-history fraud report, in which only duplicate transactions make a customer high risk."""
    report = risk.build_lifetime_fraud_risk_report(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    )
    return Warehouse(spark, warehouse).publish("fraud_risk_report_lifetime", report)


def fraud_review_queue(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rank risky customers by review priority."""
    return risk.fraud_review_queue(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions"), as_of
    )


def risk_level_history(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Compute every customer's risk level as of the first day of each of the last `months` months."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    end_month = as_of.replace(day=1)
    return risk.risk_level_history(
        customers, tx, shift_months(end_month, 1 - months), end_month
    )


def risk_version_comparison(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compare the two fraud reports by counting customers per pair of risk levels."""
    return risk.risk_version_comparison(
        *read_tables(spark, data_dir, "bank_customers", "bank_transactions"), as_of
    )


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fraud signal against the transactions that analysts flagged."""
    tx, flags = read_tables(
        spark, data_dir, "bank_transactions", "suspicious_transactions"
    )
    return investigation.fraud_rule_backtest(tx, flags)


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine banking and insurance risk indicators into one row per customer."""
    bank_tables = (
        "bank_customers",
        "evaluates",
        "suspicious_activity",
        "suspicious_transactions",
        "bank_transactions",
    )
    return investigation.customer_risk_profile(
        *read_tables(spark, data_dir, *bank_tables, "claims", "fraud_cases")
    )


def flagged_transaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flagged transaction with the customer's point-in-time balance and score."""
    flags, tx, evaluations = read_tables(
        spark, data_dir, "suspicious_transactions", "bank_transactions", "evaluates"
    )
    return investigation.flagged_transaction_context(flags, tx, evaluations)


def activity_before_reports(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Summarize each reported customer's activity in the `days` days leading up to the report."""
    reports, tx = read_tables(
        spark, data_dir, "suspicious_activity", "bank_transactions"
    )
    return investigation.activity_before_reports(reports, tx, days)
