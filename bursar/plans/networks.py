"""Graph analytics jobs over transfers and shared policies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bursar.functions.dates import EXTRACT_DATE
from bursar.operators import networks
from bursar.sources.extracts import read_table, read_tables


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's transfer network and count its members reported for suspicious activity."""
    return networks.find_transfer_networks(
        *read_tables(spark, data_dir, "bank_transactions", "suspicious_activity")
    )


def transfer_communities(
    spark: SparkSession, data_dir: str, *, max_size: int = 50
) -> DataFrame:
    """Split the transfer networks into densely connected communities small enough for one team to investigate."""
    return networks.detect_transfer_communities(
        read_table(spark, data_dir, "bank_transactions"), max_size
    )


def circular_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers whose transfers form cycles, allowing funds to return to the sender."""
    return networks.circular_transfer_groups(
        read_table(spark, data_dir, "bank_transactions")
    )


def transfer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank to measure where transferred funds concentrate."""
    return networks.compute_transfer_influence_rank(
        read_table(spark, data_dir, "bank_transactions")
    )


def hops_from_reported_customers(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the number of transfer hops from a recently reported customer to each downstream account."""
    tx, reports = read_tables(
        spark, data_dir, "bank_transactions", "suspicious_activity"
    )
    return networks.hops_from_reported_customers(tx, reports, as_of)


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace which accounts the funds from flagged transfers could have reached, and when."""
    return networks.flagged_funds_trace(
        *read_tables(spark, data_dir, "bank_transactions", "suspicious_transactions")
    )


def claim_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers who claim on each other's policies, with their claims and fraud cases."""
    return networks.claim_rings(*read_tables(spark, data_dir, "claims", "fraud_cases"))
