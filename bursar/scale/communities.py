"""Size-bounded community detection by iteratively merging the communities with the highest affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.scale.components import with_vertex_attributes
from bursar.sources.scratch import Scratch

# Affinities are bucketed in steps of about 13%, with a hash as the tie-breaker. This lets a long chain
# of slowly increasing affinities merge in parallel instead of one edge per iteration.
_AFFINITY_BUCKETS_PER_LOG_UNIT = 8


def detect_communities(
    edges: DataFrame, max_size: int, min_affinity: float
) -> DataFrame:
    """Assign a `community` to each `id`, given undirected edges `src`, `dst` with a positive integer `weight`.

    The affinity of two communities is the edge weight between them divided by the geometric mean of their
    volumes (total weighted degree). It is independent of graph size and prevents a hub from absorbing
    small adjacent communities. Communities merge while their affinity is at least `min_affinity`,
    the merge increases modularity, and the result has at most `max_size` members.
    Every community is connected, and the result does not depend on how the input is partitioned.
    """
    scratch = Scratch(edges.sparkSession)
    community_edges, total_weight = scratch.save_measured(
        "ties", _sum_edge_weights(edges), F.sum("weight")
    )
    endpoints = community_edges.select(
        F.explode(F.array("src", "dst")).alias("id"), "weight"
    )
    members = (
        endpoints.groupBy("id")
        .agg(F.sum("weight").alias("volume"))
        .withColumn("community", F.col("id"))
    )
    members = scratch.save("members", members)
    while total_weight:
        community_stats = members.groupBy(F.col("community").alias("id")).agg(
            F.count("*").alias("size"), F.sum("volume").alias("volume")
        )
        volume_product = F.col("src_volume").cast("double") * F.col("dst_volume")
        candidate_edges = (
            with_vertex_attributes(community_edges, community_stats)
            .withColumn("affinity", F.col("weight") / F.sqrt(volume_product))
            .filter(F.col("affinity") >= min_affinity)
            .filter(F.col("weight") > volume_product / (2 * total_weight))
            .filter(F.col("src_size") + F.col("dst_size") <= max_size)
        )
        proposals, proposal_count = scratch.save_measured(
            "choices", _find_closest_partners(candidate_edges), F.count("*")
        )
        if not proposal_count:
            break
        merges = scratch.save("moves", _select_merges(proposals, max_size))
        joined = members.join(
            merges.withColumnRenamed("id", "community"), "community", "left"
        )
        members = scratch.save(
            "members",
            joined.withColumn("community", F.coalesce("into", "community")).drop(
                "into"
            ),
        )
        remapped_ids = {
            endpoint: F.coalesce(f"{endpoint}_into", endpoint)
            for endpoint in ("src", "dst")
        }
        community_edges = scratch.save(
            "ties",
            _sum_edge_weights(
                with_vertex_attributes(community_edges, merges, "left").withColumns(
                    remapped_ids
                )
            ),
        )
    scratch.discard("ties", "choices", "moves")
    return members.select("id", "community")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    """Sum edge weights per unordered pair of vertices, excluding self-loops."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
            "weight",
        )
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _find_closest_partners(edges: DataFrame) -> DataFrame:
    """Find each community's best `partner`. Scores are symmetric, so at least the top edge is a mutual match."""

    def build_candidate(endpoint: str, other_endpoint: str):
        return F.struct(
            F.floor(F.log("affinity") * _AFFINITY_BUCKETS_PER_LOG_UNIT).alias("grade"),
            F.xxhash64("src", "dst").alias("luck"),
            F.col(other_endpoint).alias("partner"),
            F.col(endpoint).alias("id"),
            F.col(f"{endpoint}_size").alias("size"),
        )

    candidates = edges.select(
        F.explode(
            F.array(build_candidate("src", "dst"), build_candidate("dst", "src"))
        ).alias("option")
    )
    return (
        candidates.groupBy("option.id")
        .agg(F.max("option").alias("best"))
        .select("best.*")
    )


def _select_merges(proposals: DataFrame, max_size: int) -> DataFrame:
    """Assign merge targets (`into`) to mutual matches, then to communities that chose them, up to `max_size` members.

    At most 1 / min_affinity ** 2 communities can choose the same partner, so window partitions stay small.
    """
    reversed_proposals = proposals.select(
        F.col("partner").alias("id"), F.col("id").alias("partner")
    )
    mutual_matches = proposals.join(reversed_proposals, ["id", "partner"]).select(
        F.col("id").alias("partner"),
        F.least("id", "partner").alias("into"),
        F.col("partner").alias("mate"),
    )
    priority_window = Window.partitionBy("into").orderBy(
        F.col("id") != F.col("mate"), F.desc("grade"), "luck", "id"
    )
    return (
        proposals.join(mutual_matches, "partner")
        .withColumn("filled", F.sum("size").over(priority_window))
        .filter(F.col("filled") <= max_size)
        .select("id", "into")
    )
