"""Exact medians of the `amount` column for groups of any size.

Spark's built-in `median` holds all of a group's distinct values in one task's memory. Here, non-hot
groups use a sort, which can spill to disk, and hot groups are first compressed to a few weighted
rows with the same count, sum and median.

Results contain the grouping columns, `amount_count`, `amount_total` and `median`, an exact decimal
that may end in half a cent. Amounts must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.money import TOTAL_TYPE, total
from bursar.scale.hot_keys import HotKeys
from bursar.scale.sizing import repartition_by_size
from bursar.sources.scratch import materialize

# Each log-scale bucket spans about 0.1% of its value, so fewer than 50,000 cover all possible amounts.
_BUCKETS_PER_LOG_UNIT = 1000


def compute_medians(
    df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Compute the count, total and median of each group. `group_cols` must include `hot_keys.keys`."""
    result = _compute_weighted_medians(
        _get_non_hot_rows(df, group_cols, hot_keys), group_cols
    )
    if not hot_keys:
        return result
    compressed = _compress_histogram(
        _build_hot_key_histogram(df, group_cols, hot_keys), group_cols
    )
    return result.unionByName(_compute_weighted_medians(compressed, group_cols))


def compute_trailing_medians(
    df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys, months: int
) -> DataFrame:
    """Compute each group's count, total and median over the `months` full months before each `month_start`.

    `df` must have a `month_start` column. Each row is replicated for every month whose lookback
    window includes it, but only after the shuffle or pre-aggregation.
    """
    monthly_cols = [*group_cols, "month_start"]

    def explode_to_later_months(weighted_df: DataFrame) -> DataFrame:
        later_months = F.array(
            *[F.add_months("month_start", offset + 1) for offset in range(months)]
        )
        return weighted_df.withColumn("month_start", F.explode(later_months))

    result = _compute_weighted_medians(
        explode_to_later_months(_get_non_hot_rows(df, monthly_cols, hot_keys)),
        monthly_cols,
    )
    if not hot_keys:
        return result
    compressed = _compress_histogram(
        explode_to_later_months(_build_hot_key_histogram(df, monthly_cols, hot_keys)),
        monthly_cols,
    )
    return result.unionByName(_compute_weighted_medians(compressed, monthly_cols))


def mark_median_rows(
    df: DataFrame, group_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Mark each group's one or two median rows among those matching `condition`. Groups must not be hot.

    The `middle` column holds the group's count and total on those rows and is null elsewhere. Data
    already partitioned by a subset of `group_cols` is not shuffled again.
    """
    group_window = Window.partitionBy(*group_cols).orderBy("amount")
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    amount_total = (
        F.sum(F.when(condition, F.col("amount"))).over(group_window).cast(TOTAL_TYPE)
    )
    totals = F.struct(
        F.col("size").alias("amount_count"), amount_total.alias("amount_total")
    )
    ranked_df = _with_cumulative_weights(
        df.withColumn("weight", F.when(condition, 1)), group_cols
    )
    return ranked_df.select(
        *df.columns, F.when(_is_median_row(), totals).alias("middle")
    )


def aggregate_median_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's count, total and median. `df` must include the rows marked by `mark_median_rows`."""
    grouped = df.filter(F.col("middle").isNotNull()).groupBy(
        *group_cols, "middle.amount_count", "middle.amount_total"
    )
    return grouped.agg(_median(F.min("amount"), F.max("amount")))


def _is_median_row() -> Column:
    return F.col("size").between(
        (F.col("through") - F.col("weight")) * 2, F.col("through") * 2
    )


def _median(lower: Column, upper: Column) -> Column:
    return ((lower + upper) / 2).cast("decimal(13,3)").alias("median")


def _get_non_hot_rows(
    df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    non_hot_df = repartition_by_size(
        df.filter(~hot_keys.test).select(*group_cols, "amount"),
        hot_keys.row_count,
        *hot_keys.keys,
    )
    return non_hot_df.withColumns({"weight": F.lit(1), "subtotal": F.col("amount")})


def _build_hot_key_histogram(
    df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    by_amount = df.filter(hot_keys.test).groupBy(*group_cols, "amount")
    return materialize(
        by_amount.agg(F.count("*").alias("weight"), total("amount").alias("subtotal"))
    )


def _with_cumulative_weights(
    weighted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `through`, the inclusive cumulative weight ordered by amount, and `size`, the group's total weight."""
    by_amount = Window.partitionBy(*group_cols).orderBy("amount")
    running_window = by_amount.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = by_amount.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return weighted_df.withColumns(
        {
            "through": F.sum("weight").over(running_window),
            "size": F.sum("weight").over(group_window),
        }
    )


def _compress_histogram(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep individual amounts in the one or two median buckets and collapse every other bucket to one row."""
    bucket = F.signum("amount") * F.floor(
        F.log1p(F.abs("amount")) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = histogram.withColumn("band", bucket.cast("int"))
    bucket_totals = bucketed_df.groupBy(*group_cols, "band").agg(
        F.min("amount").alias("amount"),
        F.sum("weight").alias("weight"),
        total("subtotal").alias("subtotal"),
    )
    ranked_df = _with_cumulative_weights(bucket_totals, group_cols)
    median_bucket_rows = bucketed_df.join(
        ranked_df.filter(_is_median_row()), [*group_cols, "band"], "left_semi"
    )
    return median_bucket_rows.unionByName(
        ranked_df.filter(~_is_median_row()).drop("through", "size")
    )


def _compute_weighted_medians(
    weighted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    lower = F.min(F.when(F.col("through") * 2 >= F.col("size"), F.col("amount")))
    upper = F.min(F.when(F.col("through") * 2 > F.col("size"), F.col("amount")))
    return (
        _with_cumulative_weights(weighted_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("amount_count"),
            total("subtotal").alias("amount_total"),
            _median(lower, upper),
        )
    )
