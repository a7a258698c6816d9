"""Running aggregates in row order, without sorting all the rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.sources.scratch import Scratch

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
RunningAggregate = tuple[Callable[[Column], Column], Column]

# Sequence numbers are unique, so a slice has at most 2 ** 16 rows. A range of slices has at most 2 ** 8 children.
_SLICE_BITS = 16
_RANGE_BITS = 8


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    period_col: str,
    sequence_col: str,
    aggregates: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows, partitioned by `hot_keys.keys`.

    Rows are ordered by `period_col`, a low-cardinality column such as a date (nulls last), and then by
    `sequence_col`, an integer that is unique within the period. `inclusive` includes the current row,
    and `backwards` aggregates the following rows instead. An empty window frame yields null.

    A non-hot key is one window partition. A hot key is split into slices, by period and then by
    blocks of sequence numbers. Each slice is prepended with an offset row holding the aggregate of
    all preceding slices, computed the same way from the totals of nested ranges of slices. The number
    of levels depends on the range of the sequence numbers. The input rows are scanned twice and
    shuffled once.
    """
    direction = F.desc_nulls_first if backwards else F.asc_nulls_last

    def accumulate(
        entries: DataFrame,
        offsets: DataFrame | None,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        end: int,
    ):
        ordering = [direction(column) for column in order_cols]
        if offsets is not None:
            entries = entries.unionByName(
                offsets.withColumn("_head", F.lit(True)), allowMissingColumns=True
            )
            ordering.insert(0, F.asc_nulls_last("_head"))
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        entries = entries.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        return (
            entries
            if offsets is None
            else entries.filter(F.col("_head").isNull()).drop("_head")
        )

    def aggregate_groups(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return entries.groupBy(*group_cols).agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
        )

    df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    frame_end = Window.currentRow if inclusive else -1
    if not hot_keys:
        return accumulate(
            df, None, hot_keys.keys, [period_col, sequence_col], frame_end
        )

    block = F.shiftright(F.col(sequence_col).cast("bigint"), _SLICE_BITS)
    df = df.withColumns(
        {
            "_span": F.when(hot_keys.test, F.col(period_col)),
            "_block": F.when(hot_keys.test, block),
        }
    )
    slice_cols = [*hot_keys.keys, "_span", "_block"]
    slice_totals, (min_block, max_block) = Scratch(df.sparkSession).save_measured(
        "slices",
        aggregate_groups(df.filter(hot_keys.test), slice_cols),
        F.array(F.min("_block"), F.max("_block")),
    )
    shifts = range(
        _RANGE_BITS,
        0 if min_block is None else (max_block - min_block).bit_length(),
        _RANGE_BITS,
    )
    ranges = {
        f"_range{bits}": F.shiftright(F.col("_block") - min_block, bits)
        for bits in reversed(shifts)
    }
    levels, offsets = ["_span", *ranges, "_block"], None
    for depth, level in enumerate(levels):
        parent_cols = [*hot_keys.keys, *levels[:depth]]
        totals = slice_totals.withColumns(ranges)
        totals = (
            totals
            if level == "_block"
            else aggregate_groups(totals, [*parent_cols, level])
        )
        offsets = accumulate(totals, offsets, parent_cols, [level], -1)
    return accumulate(
        df, offsets.drop(*ranges), slice_cols, [period_col, sequence_col], frame_end
    ).drop("_span", "_block")


def with_row_number(
    df: DataFrame, output_col: str, sequence_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add a global 1-based row number, ordered by the low-cardinality `order_by` columns and then `sequence_col`."""
    keyed_df = df.withColumn("_period", F.struct(*order_by) if order_by else F.lit(0))
    counter = {output_col: (F.sum, F.lit(1))}
    return with_running_aggregates(
        keyed_df, HotKeys(df), "_period", sequence_col, counter, inclusive=True
    ).drop("_period")
