"""Assign candidate texts to comparison tasks. Only ids are shuffled here, and no task holds a large bucket.

A node's `group` identifies a node it is already known to be connected to, so nodes in the same group
do not need to be compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.sources.scratch import Scratch

# Average number of texts sampled from an oversized pool. All its tiles use them to identify its common content.
_NUM_REFERENCE_TEXTS = 16
_NUM_SALTS = 64


@dataclass(frozen=True)
class BlockLimits:
    """Approximate block capacity in `texts` and `shingles`, and the block limit for all-pairs comparison (`paired`)."""

    texts: int = 256
    shingles: int = 2**18
    paired: int = 4


def build_candidate_pools(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each `node` (with `size`, `group` and `buckets`) to a `pool` for each of its multi-group buckets.

    A node's `reach` is the sum of those buckets' sizes, which is highest for nodes central to a set of
    duplicates. A bucket's pool id is its member with the highest reach, the *pivot*. As a result,
    duplicates that match on many bands are still compared in only one or two pools.
    """
    entries = nodes.select(
        "node", "size", "group", F.explode("buckets").alias("bucket")
    )
    has_multiple_groups = (F.min("group") != F.max("group")).alias("mixed")
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"), has_multiple_groups, _salt_bitmask())
        .filter("mixed")
    )
    reach = F.sum("members").over(Window.partitionBy("node")).alias("reach")
    members = scratch.save(
        "members",
        _join_totals_salted(entries, bucket_sizes, "bucket").select(
            *entries.columns, reach
        ),
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("pivot"), _salt_bitmask()
    )
    pooled = _join_totals_salted(members.drop("reach"), pivots, "bucket").withColumn(
        "pool", F.col("pivot.node")
    )
    return scratch.save(
        "members",
        pooled.select("pool", "pivot.reach", "node", "size", "group").distinct(),
    )


def assign_block_pairs(
    pools: DataFrame, limits: BlockLimits, may_split: bool
) -> DataFrame:
    """Return one row per node and block pair: its `block` in the pool, and the block it is compared `against`.

    The *outer* nodes, those outside the pool's largest group, are compared with each other and with that
    group, so a block can pair with itself. If they fill too many blocks, the pool is flagged as `split`
    instead. Each member is then compared only with block 0, which holds the pivot and a few reference texts.
    """
    # A node's load is the block capacity it uses, measured in shingles.
    load = F.least(
        F.greatest("size", F.lit(limits.shingles // limits.texts)),
        F.lit(limits.shingles),
    )
    group_stats = pools.groupBy("pool", "group").agg(
        F.sum(load).alias("load"),
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        _salt_bitmask(),
    )
    # A pool that fits in one block is not worth separating into inner and outer nodes.
    inner_load = F.when(F.sum("load") > limits.shingles, F.max("load")).otherwise(0)
    pool_layouts = group_stats.groupBy("pool").agg(
        F.max_by("group", F.struct("load", "group")).alias("largest"),
        F.ceil(inner_load / limits.shingles).cast("int").alias("inner"),
        F.ceil((F.sum("load") - inner_load) / limits.shingles)
        .cast("int")
        .alias("outer"),
        F.sum("members").alias("members"),
        F.min("smallest").alias("smallest"),
        F.bit_or("lanes").alias("lanes"),
    )

    inner_blocks = F.col("inner")
    outer_blocks = F.col("outer")
    is_split = F.col("split")
    is_reference = F.col("witness")
    is_inner = (F.col("group") == F.col("largest")) & (inner_blocks > 0)
    is_sampled = is_split & (
        (F.col("node") == F.col("pool"))
        | (_node_hash_bucket(F.col("members")) < _NUM_REFERENCE_TEXTS)
    )
    block = (
        F.when(is_reference, 0)
        .when(is_split, 1 + _node_hash_bucket(inner_blocks + outer_blocks))
        .when(is_inner, outer_blocks + _node_hash_bucket(inner_blocks))
    )
    last_block = (
        F.when(is_reference, inner_blocks + outer_blocks)
        .when(is_split, 0)
        .when(is_inner, outer_blocks - 1)
        .otherwise(inner_blocks + outer_blocks - 1)
    )
    return (
        _join_totals_salted(pools, pool_layouts, "pool")
        .withColumn("split", (outer_blocks > limits.paired) & may_split)
        .withColumn(
            "witness",
            F.explode(
                F.when(is_sampled, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(
            *pools.columns,
            "split",
            "smallest",
            block.otherwise(_node_hash_bucket(outer_blocks)).alias("block"),
            F.explode(F.sequence(is_reference.cast("int"), last_block)).alias(
                "against"
            ),
        )
    )


def _node_hash_bucket(num_buckets: Column | int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(num_buckets))


def _salt_bitmask() -> Column:
    """Aggregate the salt values used by a key's nodes into a bitmask."""
    return F.bit_or(
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            _node_hash_bucket(_NUM_SALTS).cast("int"),
        )
    ).alias("lanes")


def _join_totals_salted(df: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
    """Join per-key totals back to their nodes with a salted join; adaptive execution handles any remaining skew.

    Totals are replicated only to the salts in `_salt_bitmask`, so the many small keys cost at most one row per node.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.getbit("lanes", salt) == 1,
    )
    salted = df.withColumn("lane", _node_hash_bucket(_NUM_SALTS).cast("int"))
    return salted.join(
        totals.withColumn("lane", F.explode(used_salts)), [join_key, "lane"]
    )
