"""Tests that skew-handling operations match their native Spark equivalents and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import fits_broadcast, lookup_join
from bursar.scale.medians import compute_medians
from bursar.scale.running import with_row_number, with_running_aggregates
from bursar.sources.scratch import materialize
from tests.support import collect_sorted_rows, settings

ROWS = 6000


@pytest.fixture(autouse=True)
def full_size_shuffles(spark, as_if_huge):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed DataFrame: half the rows have key 1 (most differing only by ID) and 10% have a null key."""

    def random_int(seed: int, upper_bound: int):
        return F.floor(F.rand(seed) * upper_bound)

    kind = F.col("kind")
    df = spark.range(ROWS).select(
        ((F.col("id") - ROWS // 2) * 2**11 + random_int(1, 3) * 2**41).alias("id"),
        random_int(2, 100).alias("kind"),
        random_int(3, 400).alias("key"),
        random_int(4, 20).alias("day"),
        ((random_int(5, 4000) - 200) / 100).cast("decimal(12,2)").alias("amount"),
    )
    return materialize(
        materialize(df).select(
            "id",
            F.when(kind < 50, 1).when(kind < 90, F.col("key")).alias("key"),
            F.when(kind < 35, 3).when(F.col("day") > 0, F.col("day")).alias("day"),
            F.when(kind < 35, 7)
            .when(F.col("key") > 20, F.col("amount"))
            .cast("decimal(12,2)")
            .alias("amount"),
        )
    )


def largest_partition_share(df: DataFrame, column: str) -> float:
    """Return the fraction of rows in the largest partition when computing `column`."""
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), column).toPandas().task
    )
    return partition_ids.value_counts().max() / len(partition_ids)


def test_hot_keys_are_detected_for_each_key_prefix(skewed):
    hot_keys = HotKeys(skewed, "key", "day", "amount", "id")
    assert collect_sorted_rows(
        skewed.where(hot_keys.first(1).test).select("key").distinct()
    ) == [(1,), (None,)]
    assert collect_sorted_rows(
        skewed.where(hot_keys.first(3).test).select("key", "day", "amount").distinct()
    ) == [(1, 3, 7)]
    assert not hot_keys and skewed.where(hot_keys.test).isEmpty()


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    bucket_counts = dict(
        collect_sorted_rows(
            skewed.select("key", HotKeys(skewed, "key").pieces).distinct()
        )
    )
    assert (
        bucket_counts.pop(1) in (16, 32)
        and bucket_counts.pop(None) == 4
        and set(bucket_counts.values()) == {1}
    )


def test_keys_below_min_rows_are_not_hot(spark, skewed):
    with settings(spark, {"bursar.hotKeys.minRows": str(ROWS)}):
        assert not HotKeys(skewed, "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join_with_narrower_key_type(spark, skewed, how):
    lookup_df = spark.range(300).select(
        F.col("id").cast("int").alias("key"), F.col("id").cast("string").alias("name")
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(300).select(
        F.col("id").alias("key"), F.col("id").alias("name")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left"), "name") > 0.5
    assert (
        largest_partition_share(lookup_join(skewed, lookup_df, ["key"]), "name") < 0.25
    )


def test_only_tables_under_the_threshold_are_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(spark.range(1000)) and not fits_broadcast(
            spark.range(10**7)
        )


def test_group_totals_match_window_aggregates_and_avoid_skew(skewed):
    totals = {
        "key": {"low": F.min("amount")},
        "day": {"sum": F.sum("amount")},
        "amount": {"size": F.count("*")},
    }
    result_df = with_group_totals(skewed, HotKeys(skewed, *totals), totals)
    expected_df = skewed.select(
        "id",
        F.min("amount").over(Window.partitionBy("key")),
        F.sum("amount").over(Window.partitionBy("key", "day")),
        F.count("*").over(Window.partitionBy("key", "day", "amount")),
    )
    assert collect_sorted_rows(
        result_df, "id", "low", "sum", "size"
    ) == collect_sorted_rows(expected_df)
    assert largest_partition_share(result_df, "size") < 0.25


@pytest.mark.parametrize(
    ("inclusive", "backwards"), [(True, False), (False, False), (False, True)]
)
def test_running_aggregates_match_window_aggregates_and_avoid_skew(
    skewed, inclusive, backwards
):
    aggregates = {
        "sum": (F.sum, F.col("amount")),
        "top": (F.max, F.struct("amount", "id")),
    }
    hot_keys = HotKeys(skewed, "key")
    result_df = with_running_aggregates(
        skewed,
        hot_keys,
        "day",
        "id",
        aggregates,
        inclusive=inclusive,
        backwards=backwards,
    )
    offset = 0 if inclusive else 1
    bounds = (
        (offset, Window.unboundedFollowing)
        if backwards
        else (Window.unboundedPreceding, -offset)
    )
    window = (
        Window.partitionBy("key")
        .orderBy(F.asc_nulls_last("day"), "id")
        .rowsBetween(*bounds)
    )
    expected_df = skewed.withColumns(
        {
            name: agg_fn(value).over(window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert largest_partition_share(result_df, "sum") < 0.25


def test_row_numbers_are_consecutive_and_avoid_single_partition(skewed):
    group_key = F.coalesce("day", F.lit(-1))
    result_df = with_row_number(skewed, "position", "id", [group_key])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.withColumn(
            "position", F.row_number().over(Window.orderBy(group_key, "id"))
        )
    )
    assert largest_partition_share(result_df, "position") < 0.25


@pytest.mark.parametrize(
    "amount",
    [
        "amount",
        "1000000 + id % 700 / 100",  # Many values fall in the same bucket
        "if(id < 0, -1, 1) * (9999999999.99 - abs(id % 7))",  # The two middle values are far apart
    ],
)
def test_medians_are_exact_for_hot_and_non_hot_keys(skewed, amount):
    df = skewed.withColumn("amount", F.expr(amount).cast("decimal(12,2)")).dropna(
        subset=["key", "amount"]
    )
    symmetric_df = df.withColumns(
        {
            "key": -F.col("key") - 1,
            "amount": F.explode(F.expr("array(amount, -amount)")),
        }
    )
    df = df.unionByName(symmetric_df)
    median = (F.median(F.col("amount") * 100) / 100).cast("decimal(13,3)")
    expected_df = df.groupBy("key").agg(F.count("*"), F.sum("amount"), median)
    assert collect_sorted_rows(
        compute_medians(df, ["key"], HotKeys(df, "key"))
    ) == collect_sorted_rows(expected_df)
