"""Shuffle sizing that scales the partition count with the input to keep per-task memory constant.

By default, Spark uses the session's fixed number of partitions and coalesces them by compressed
size. A narrow row takes a few bytes when compressed, but hundreds in a sort or a hash table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session config key and default: the target number of rows for one task to sort or aggregate.
ROWS_PER_TASK = ("bursar.shuffle.rowsPerTask", "500000")


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed for `row_count` rows, rounding down."""
    return row_count // int(spark.conf.get(*ROWS_PER_TASK))


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` rows need multiple tasks. Smaller inputs use Spark's default shuffle sizing."""
    return estimate_task_count(spark, row_count) > 1


def repartition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition `df` by `keys`. Large inputs are sized from `row_count`, with at least one partition per core."""
    spark = df.sparkSession
    if not is_large(spark, row_count):
        return df.repartition(*keys)
    return df.repartition(
        max(
            estimate_task_count(spark, row_count), spark.sparkContext.defaultParallelism
        ),
        *keys,
    )
