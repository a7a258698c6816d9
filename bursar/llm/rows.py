"""Document keys and deduplication helpers for data with null ids and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from bursar.scale.hot_keys import HotKeys
from bursar.scale.running import with_running_aggregates


def document_key() -> Column:
    """Build a composite key from the id, source and text hash. Using a struct makes joins on it null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based row number among rows with the same `identity` value.

    `df` must come from a materialized table with a unique `serial`, so numbering is stable across task retries.
    """
    aggregates = {"copy": (F.sum, F.lit(1))}
    numbered = with_running_aggregates(
        df.withColumn("_all", F.lit(0)),
        HotKeys(df, "identity"),
        "_all",
        "serial",
        aggregates,
    )
    return numbered.withColumn("copy", F.coalesce("copy", F.lit(0))).drop("_all")


def deduplicate_by_key(
    key_field: StructField, key_expr: Column, docs: DataFrame
) -> DataFrame:
    """Return one record of `docs`, as a `row` struct, per distinct `key_expr`. Deduplicates map-side before the shuffle.

    The key takes the name and exact type of `key_field`, which it will be joined to. Any cast in
    that join, even of nullability alone, would shuffle the rows a second time.
    """
    return docs.select(
        key_expr.cast(key_field.dataType).alias(key_field.name),
        F.struct("*").alias("row"),
    ).dropDuplicates([key_field.name])
