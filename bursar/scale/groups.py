"""Skew-aware group and window aggregations that shuffle the data once and keep hot groups distributed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import fits_broadcast
from bursar.scale.sizing import is_large, repartition_by_size


def aggregate_by_key(
    df: DataFrame, hot_keys: HotKeys, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a potentially high-cardinality aggregation whose grouping columns include `hot_keys.keys`.

    Map-side aggregation would hold most of an input split in a hash table for little benefit, so it
    is only used for hot keys. The remaining rows are first shuffled into fixed-size partitions.
    """
    if not needs_repartition(df, hot_keys):
        return aggregate(df)
    non_hot_df = aggregate(
        repartition_by_size(
            df.filter(~hot_keys.test), hot_keys.row_count, *hot_keys.keys
        )
    )
    return (
        non_hot_df.unionByName(aggregate(df.filter(hot_keys.test)))
        if hot_keys
        else non_hot_df
    )


def needs_repartition(df: DataFrame, hot_keys: HotKeys) -> bool:
    """Return whether `df` needs multiple tasks. Streaming and broadcastable inputs return False without sampling."""
    return not (df.isStreaming or fits_broadcast(df)) and is_large(
        df.sparkSession, hot_keys.row_count
    )


def with_group_totals(
    df: DataFrame, hot_keys: HotKeys, aggs_by_key: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Add nested group aggregates to every row, like unordered window functions. Null is a valid key.

    `hot_keys.keys` lists the grouping columns from outermost to innermost. `aggs_by_key` maps a
    grouping column to the named aggregates for the key prefix ending at that column.

    The outermost non-hot groups are each kept in one partition, where window functions aggregate
    them and their subgroups. Hot groups are salted, and their totals are aggregated separately and
    broadcast, which is safe because each level has at most `hot_keys.limit` hot groups.
    """
    levels = [hot_keys.first(depth + 1) for depth in range(len(hot_keys.keys))]
    partition_cols = [hot_keys.keys[0]]
    result = df
    if levels[0]:
        non_hot_hashes = [F.when(~level.test, F.hash(*level.keys)) for level in levels]
        result = result.withColumn(
            "_lane",
            F.pmod(
                F.coalesce(*non_hot_hashes, _hot_group_salt(df, hot_keys)),
                F.lit(hot_keys.limit),
            ),
        )
        partition_cols.append("_lane")
    result = repartition_by_size(result, hot_keys.row_count, *partition_cols)

    # Start with the innermost window so that the outer windows can reuse its sort.
    level_aggs = [
        (level, aggs_by_key[level.keys[-1]])
        for level in reversed(levels)
        if aggs_by_key.get(level.keys[-1])
    ]
    for level, aggregates in level_aggs:
        window = Window.partitionBy(*partition_cols, *level.keys[1:])
        result = result.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    for level, aggregates in level_aggs:
        if level:
            result = _with_hot_totals(result, df, level, aggregates)
    return result.drop("_lane")


def _hot_group_salt(df: DataFrame, hot_keys: HotKeys) -> Column:
    """Return the salt for innermost hot groups, or a constant if there are none, to allow column pruning."""
    return F.hash(*df.columns) if hot_keys else F.lit(0)


def _with_hot_totals(
    result: DataFrame,
    df: DataFrame,
    hot_keys: HotKeys,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*hot_keys.keys)
    agg_struct = F.struct(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    totals_df = (
        df.filter(hot_keys.test)
        .groupBy(*hot_keys.keys)
        .agg(agg_struct.alias("_whole"))
        .select(join_key.alias("_group"), "_whole")
    )
    is_hot = F.col("_whole").isNotNull()
    return (
        result.withColumn("_group", join_key)
        .join(F.broadcast(totals_df), "_group", "left")
        .withColumns(
            {
                name: F.when(is_hot, F.col("_whole")[name]).otherwise(F.col(name))
                for name in aggregates
            }
        )
        .drop("_group", "_whole")
    )
