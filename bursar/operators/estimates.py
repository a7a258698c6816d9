"""Sketch-based estimates for metrics that would require shuffling the whole ledger to compute exactly.

Each input partition emits one small sketch per group. When there are few groups, sketches are first
merged within `_NUM_SALT_BUCKETS` salt buckets, so that no task has to read one from every partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.bank_rules import LARGE_AMOUNT_THRESHOLD, STATISTICS_MONTHS
from bursar.functions.dates import filter_to_lookback, month_start
from bursar.functions.money import (
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
    is_transaction_type,
    total,
)
from bursar.operators.amounts import CUSTOMER_TYPE_KEYS, filter_cash_movements
from bursar.operators.flows import filter_dated_transactions
from bursar.scale.hot_keys import HotKeys

_NUM_SALT_BUCKETS = 64

# Sketch sizes and their approximation errors.
_MEDIAN_SKETCH_SIZE = 1024  # about 0.3% rank error
_QUANTILE_SKETCH_SIZE = 8192  # about 0.04% rank error
_DISTINCT_SKETCH_BITS = 14  # 0.8% standard error
_TRACKED_CUSTOMERS = 5000  # count error of at most 0.05% of the month's rows


def approx_customer_medians(
    tx: DataFrame, as_of: date, months: int = STATISTICS_MONTHS
) -> DataFrame:
    """Compute the exact count and mean and an approximate median per customer and type, in bounded memory per group.

    Every median comes from a KLL sketch, which retains all values for groups of up to 1024 amounts.
    Only hot customers are salted, because their rows span every input partition.
    """
    recent = filter_cash_movements(filter_to_lookback(tx, as_of, months))
    salted = recent.withColumn(
        "lane", F.when(HotKeys(recent, "customer_id").test, _lane())
    )
    exact_aggs = {"amount_count": F.count("*"), "amount_total": total("amount")}
    estimates = _estimate_quantiles(
        salted,
        CUSTOMER_TYPE_KEYS,
        exact_aggs,
        {"approx_median": 0.5},
        _MEDIAN_SKETCH_SIZE,
    )
    mean = F.col("amount_total").cast("double") / F.col("amount_count")
    return estimates.select(
        *CUSTOMER_TYPE_KEYS, "amount_count", mean.alias("avg_amount"), "approx_median"
    )


def approx_amount_quantiles(
    tx: DataFrame, limit: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Estimate p50, p95 and p99 per type and location, with exact counts of all amounts and of those above `limit`."""
    amounts = tx.filter(
        is_transaction_type(DEPOSIT, WITHDRAWAL, TRANSFER) & F.col("amount").isNotNull()
    )
    return _estimate_quantiles(
        amounts.withColumn("lane", _lane()),
        ["transaction_type", "location"],
        {
            "amount_count": F.count("*"),
            "over_limit": F.count_if(F.col("amount") > limit),
        },
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
        _QUANTILE_SKETCH_SIZE,
    )


def approx_active_customers(
    tx: DataFrame, spans: Sequence[int] = (1, 30, 365)
) -> DataFrame:
    """Estimate distinct active customers for each ledger date over trailing windows of `spans` days.

    Dates are split into blocks of the window length. Each window is then a prefix of the current block
    plus a suffix of the previous one. Both are running unions, so each daily sketch is merged a few
    times instead of once for every day in the window.
    """
    daily_sketches = (
        filter_dated_transactions(tx)
        .select("transaction_date", "customer_id", _lane())
        .groupBy("transaction_date", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy(F.col("transaction_date").alias("activity_date"))
        .agg(
            F.sum("rows").alias("transaction_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    day = F.unix_date("activity_date")
    span = F.col("span")
    is_carryover = F.col("carried")
    with_blocks = (
        daily_sketches.withColumn("span", F.explode(F.lit(list(spans))))
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "block": F.floor(day / span) + is_carryover.cast("int"),
                "offset": F.pmod(day, span),
            }
        )
    )
    block_window = Window.partitionBy("span", "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sketch = F.hll_union_agg(F.when(~is_carryover, F.col("sketch"))).over(
        prefix_window
    )
    suffix_sketch = F.hll_union_agg(F.when(is_carryover, F.col("sketch"))).over(
        suffix_window
    )
    merged = F.when(
        F.bool_or(is_carryover).over(suffix_window),
        F.hll_union(prefix_sketch, suffix_sketch),
    ).otherwise(prefix_sketch)
    return (
        with_blocks.withColumn("active", F.hll_sketch_estimate(merged))
        .filter(~is_carryover)
        .groupBy("activity_date", "transaction_count")
        .agg(
            *[
                F.max(F.when(span == length, F.col("active"))).alias(
                    f"active_{length}d"
                )
                for length in spans
            ]
        )
    )


def approx_heavy_customers(tx: DataFrame, share: float = 0.003) -> DataFrame:
    """Return heavy hitters: customers estimated to account for more than `share` of a month's transactions."""
    max_tracked = F.lit(_TRACKED_CUSTOMERS)
    # Fewer than 1 / share customers can exceed the share; request twice that to allow for overestimates.
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / share))
    )
    return (
        filter_dated_transactions(tx)
        .select(
            month_start("transaction_date").alias("month_start"), "customer_id", _lane()
        )
        .groupBy("month_start", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("customer_id"), max_tracked
            ).alias("sketch"),
        )
        .groupBy("month_start")
        .agg(
            F.sum("rows").alias("month_transactions"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "month_start",
            "month_transactions",
            F.inline(top_k).alias("customer_id", "estimated_count"),
        )
        .filter(F.col("estimated_count") > F.col("month_transactions") * share)
        .select("month_start", "customer_id", "month_transactions", "estimated_count")
    )


def _estimate_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    exact_aggs: Mapping[str, Column],
    quantiles: Mapping[str, float],
    sketch_size: int,
) -> DataFrame:
    """Compute `exact_aggs` (counts or sums) and approximate amount `quantiles` per group.

    `df` must include the salt column `lane`.
    """
    sketch = F.kll_sketch_agg_double(F.col("amount").cast("double"), sketch_size)
    merged = F.kll_merge_agg_double("sketch", sketch_size)
    return (
        df.groupBy(*group_keys, "lane")
        .agg(*_alias_columns(exact_aggs), sketch.alias("sketch"))
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in exact_aggs], merged.alias("sketch"))
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
                for name, q in quantiles.items()
            }
        )
        .drop("sketch")
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _lane() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_SALT_BUCKETS)).alias("lane")
