"""Data quality jobs that audit the source tables against their declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bursar.operators import quality
from bursar.sources.extracts import read_tables_by_name
from bursar.sources.schemas import (
    BANK_TABLES,
    CLAIM_TABLES,
    TABLES,
    UNENFORCED_FOREIGN_KEYS,
)

# Columns that should be unique in source tables without a key constraint.
_EXPECTED_UNIQUE_KEYS = {
    "transaction_feed": "transaction_id",
    "payments": "claim_id",
    "fraud_cases": "claim_id",
}

# Numeric columns ingested as strings, and the max digits their target type allows before the decimal point.
_MAX_WHOLE_DIGITS = {"transaction_feed": {"amount": 10}}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the transaction feed, payments and fraud cases."""
    return quality.union_findings(
        quality.with_labels(
            quality.key_violations(df, _EXPECTED_UNIQUE_KEYS[name]), table_name=name
        )
        for name, df in read_tables_by_name(
            spark, data_dir, _EXPECTED_UNIQUE_KEYS
        ).items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key for values with no matching row in the parent table."""
    tables = read_tables_by_name(
        spark, data_dir, (*BANK_TABLES, *CLAIM_TABLES, "claim_requests")
    )
    foreign_keys = [
        (name, TABLES[name].parent) for name in tables if TABLES[name].parent
    ]
    return quality.union_findings(
        quality.with_labels(
            quality.find_orphan_ids(
                tables[child], column, tables[parent], TABLES[parent].key
            ),
            child_table=child,
            child_column=column,
        )
        for child, (column, parent) in (*foreign_keys, *UNENFORCED_FOREIGN_KEYS.items())
    )


def column_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed their column's declared length or precision."""
    tables_with_limits = [
        name
        for name in (*BANK_TABLES, *CLAIM_TABLES, "transaction_feed")
        if TABLES[name].max_lengths
    ]
    return quality.union_findings(
        quality.with_labels(
            quality.find_limit_violations(
                df, df.columns[0], TABLES[name].max_lengths, _MAX_WHOLE_DIGITS.get(name)
            ),
            table_name=name,
        )
        for name, df in read_tables_by_name(spark, data_dir, tables_with_limits).items()
    ).distinct()
