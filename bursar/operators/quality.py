"""Read-only data quality checks that return violations of primary keys, foreign keys and column limits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.parsing import whole_digits
from bursar.scale.groups import aggregate_by_key
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import fits_broadcast, sized_join


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of `key`; `distinct_rows` is 1 when the rows are exact duplicates."""

    def count_rows_per_key(subset: DataFrame) -> DataFrame:
        by_key = (
            subset.groupBy(df.columns)
            .agg(F.count("*").alias("copies"))
            .groupBy(F.col(key).alias("key_value"))
        )
        return by_key.agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
        )

    return (
        aggregate_by_key(df, HotKeys(df, key), count_rows_per_key)
        .select(
            "key_value",
            F.when(F.col("key_value").isNull(), "null_key")
            .when(F.col("row_count") > 1, "repeated_key")
            .alias("problem"),
            "row_count",
            "distinct_rows",
        )
        .filter(F.col("problem").isNotNull())
    )


def find_orphan_ids(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null `foreign_key` values in `child` that are missing from `parent`, with their row counts."""
    by_foreign_key = child.filter(F.col(foreign_key).isNotNull()).groupBy(
        F.col(foreign_key).alias("missing_id")
    )
    parent_ids = parent.select(F.col(parent_key).alias("missing_id"))
    shuffle_row_count = 0 if fits_broadcast(parent_ids) else parent_ids.count()
    # Avoid an anti join, which would reuse the partitioning of the child counts regardless of the parent's size.
    child_counts = by_foreign_key.agg(F.count("*").alias("row_count"))
    joined = sized_join(
        child_counts,
        parent_ids.withColumn("found", F.lit(True)),
        ["missing_id"],
        "left",
        shuffle_row_count,
    )
    return joined.filter(F.col("found").isNull()).drop("found")


def find_limit_violations(
    df: DataFrame,
    id_col: str,
    max_lengths: Mapping[str, int],
    max_whole_digits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Find strings over their length limit, in code points, and numbers with too many integer digits."""
    size_checks = [
        (column, F.char_length(column), limit) for column, limit in max_lengths.items()
    ]
    for column, limit in (max_whole_digits or {}).items():
        size_checks.append((column, whole_digits(F.col(column).cast("string")), limit))
    size_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            size.alias("actual_size"),
            F.lit(limit).alias("allowed_size"),
        )
        for column, size, limit in size_checks
    ]
    return (
        df.select(F.col(id_col).alias("row_id"), F.inline(F.array(*size_structs)))
        .filter(F.col("actual_size") > F.col("allowed_size"))
        .select("column_name", "row_id", "actual_size", "allowed_size")
    )


def with_labels(findings: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of `findings`."""
    return findings.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def union_findings(findings: Iterable[DataFrame]) -> DataFrame:
    """Union the findings of several checks into one DataFrame."""
    return reduce(DataFrame.unionByName, findings)
