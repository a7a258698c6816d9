"""Load-time validation of table constraints, with a reason recorded for each rejected row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.nulls import empty_to_null, is_true
from bursar.operators.quality import (
    key_violations,
    with_labels,
    find_orphan_ids,
    union_findings,
)
from bursar.scale.joins import lookup_join, with_membership
from bursar.sources.schemas import TABLES, Table

TOO_LONG = "too_long"
NO_PARENT = "no_parent"


class KeyViolationError(ValueError):
    """Raised when a primary key is null or duplicated, so the correct row cannot be determined."""


def require_unique_keys(extracts: Mapping[str, DataFrame]) -> None:
    """Raise `KeyViolationError` if any extract has a null or duplicate value in its declared primary key."""
    violations = [
        with_labels(
            key_violations(df.select(TABLES[name].key), TABLES[name].key),
            table_name=name,
        )
        for name, df in extracts.items()
        if TABLES[name].key
    ]
    violation = (
        union_findings(violations).orderBy("table_name", "key_value").first()
        if violations
        else None
    )
    if violation is not None:
        key = TABLES[violation.table_name].key
        raise KeyViolationError(
            f"{violation.table_name} has {violation.row_count} row(s) with {key} {violation.key_value}"
        )


def blank_text_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return rows.withColumns(
        {
            name: empty_to_null(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def exceeds_max_length(table: Table) -> Column:
    """Return a predicate for rows in which any string exceeds its declared maximum length."""
    too_long = F.lit(False)
    for column, limit in table.max_lengths.items():
        too_long |= F.char_length(column) > limit
    return is_true(too_long)


def find_missing_parent_keys(
    rows: DataFrame, table: Table, parent: DataFrame
) -> DataFrame:
    """Return the distinct foreign key values that are missing from `parent`."""
    foreign_key, parent_name = table.parent
    return find_orphan_ids(rows, foreign_key, parent, TABLES[parent_name].key).select(
        F.col("missing_id").alias(foreign_key)
    )


def split_rejects(
    rows: DataFrame, table: Table, missing_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into valid and rejected rows, recording the first applicable reason in `rejected_for`.

    `missing_keys` comes from `find_missing_parent_keys`. It is normally tiny, so the rows are not shuffled.
    """
    reason = F.when(exceeds_max_length(table), TOO_LONG)
    checked = rows
    if missing_keys is not None:
        checked = with_membership(rows, missing_keys, table.parent.column, "orphan")
        reason = reason.when(F.col("orphan"), NO_PARENT)
    rejected = checked.filter(reason.isNotNull()).select(
        *rows.columns, reason.alias("rejected_for")
    )
    return checked.filter(reason.isNull()).select(rows.columns), rejected


def build_load_report(
    table_name: str, rows_loaded: int, rejected: DataFrame
) -> DataFrame:
    """Return a one-row summary of an extract with counts of rows read, loaded and rejected for each reason."""
    reason = F.col("rejected_for")
    loaded_count = F.lit(rows_loaded).cast("bigint")
    return rejected.agg(
        F.lit(table_name).alias("table_name"),
        (loaded_count + F.count("*")).alias("rows_read"),
        loaded_count.alias("rows_loaded"),
        F.count_if(reason == TOO_LONG).alias(TOO_LONG),
        F.count_if(reason == NO_PARENT).alias(NO_PARENT),
    )


def append_rows(existing: DataFrame, rows: DataFrame, table: Table) -> DataFrame:
    """Conform `rows` to the table's schema and union them with `existing`."""
    return existing.unionByName(table.conform(rows))


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`. Appending only these makes a job idempotent."""
    return lookup_join(
        incoming, existing.select(key_cols).distinct(), key_cols, "left_anti"
    ).select(incoming.columns)
