"""Skew-aware joins from a large DataFrame to a lookup table with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.scale.sizing import is_large, repartition_by_size


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Use a broadcast join if `table` is small enough, and otherwise fall back to `salted_join`.

    `how` is inner, left, left_semi or left_anti. Pass `hot`, built on some or all of the join keys,
    to reuse an estimate or to sample a table that is cheaper to scan than `df`.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    return salted_join(df, table, on, how, HotKeys(df, *on) if hot is None else hot)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def sized_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Join inputs that have no hot keys, sizing any shuffle for approximately `row_count` rows."""
    broadcast_candidates = (table, df) if how == "inner" else (table,)
    if is_large(df.sparkSession, row_count) and not any(
        map(fits_broadcast, broadcast_candidates)
    ):
        table = repartition_by_size(table, row_count, *on)
        # Spark would push a semi or anti join below a repartition of `df`; it partitions the scan to match `table`.
        if how not in ("left_semi", "left_anti"):
            df = repartition_by_size(df, row_count, *on)
    return df.join(table, list(on), how)


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Run a shuffle join that splits each hot key in `df`, including null, into salt buckets based on its size.

    The matching rows of `table` are replicated once per bucket. The salt is a hash of the row, so
    partitioning is deterministic across task retries. Exact duplicates share a salt and should be
    aggregated or dropped beforehand.
    """
    if not hot:
        return sized_join(df, table, on, how, hot.row_count)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), hot.pieces))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.pieces - 1))
    )
    return sized_join(
        salted_df, replicated_df, [*on, "_salt"], how, hot.row_count
    ).drop("_salt")


def with_membership(
    df: DataFrame,
    members: DataFrame,
    key: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean `output_col` indicating whether `key` is in `members`, which must have unique keys."""
    joined_df = lookup_join(
        df, members.select(key, F.lit(True).alias(output_col)), [key], hot=hot
    )
    return joined_df.withColumn(output_col, F.col(output_col).isNotNull())


def prefilter_by_keys(table: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the keys in `filter_df` if they can be broadcast; otherwise return it unchanged."""
    keys = filter_df.select(key).distinct()
    return (
        table.join(F.broadcast(keys), key, "left_semi").select(table.columns)
        if fits_broadcast(keys)
        else table
    )


def filter_matching_rows(
    stored_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of a large `stored_df` whose join keys appear in a small `batch_df`.

    The batch's min/max range for the first join key is pushed down to the scan to skip files outside
    it. This helps when the column correlates with ingestion order, as ids and dates do. A batch within
    the broadcast threshold then filters the remaining rows without shuffling the stored table.
    """
    min_key, max_key = batch_df.agg(F.min(on[0]), F.max(on[0])).first()
    in_range_df = stored_df.filter(F.col(on[0]).between(F.lit(min_key), F.lit(max_key)))
    return lookup_join(
        in_range_df, batch_df.select(*on).distinct(), on, "left_semi"
    ).select(stored_df.columns)
