"""Connected and strongly connected components of a graph given as an edge list of `src` and `dst` ids.

Each iteration runs a few joins and aggregations and is checkpointed to shared storage, so losing an
executor costs at most one iteration. Loops run until convergence, with no iteration limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.scale.propagation import Travel, propagate_min_labels
from bursar.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` that has an edge to another vertex with its `component`, the smallest id in that component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest id. The number
    of edges never grows, and the number of iterations grows with the logarithm of the graph's size.
    """
    scratch = Scratch(edges.sparkSession)
    canonical_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    pairs, pair_count = scratch.save_measured(
        "pairs", canonical_edges.distinct(), F.count("*")
    )
    while True:
        unconverged, unconverged_count = scratch.save_measured(
            "unsettled", _find_unconverged_vertices(pairs), F.count("*")
        )
        if not unconverged_count:
            break
        # Large-star preserves every `high`, so small-star's hot keys can also be detected from the checkpointed pairs.
        low_hot_keys, high_hot_keys = (
            HotKeys(pairs, endpoint, at_most=pair_count) for endpoint in ("low", "high")
        )
        pairs = scratch.save(
            "pairs",
            _small_star(_large_star(pairs, unconverged, low_hot_keys), high_hot_keys),
        )
    roots = pairs.select(
        F.col("low").alias("id"), F.col("low").alias("component")
    ).distinct()
    return pairs.select(
        F.col("high").alias("id"), F.col("low").alias("component")
    ).unionByName(roots)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `id` on a cycle, plus some singletons, with an arbitrary `component` shared by mutually reachable ids.

    Vertices get a pseudo-random rank, and the minimum upstream and downstream ranks are propagated to each.
    If the two match, the vertex is in the same component as the vertex with that rank. Members of any other
    component share the same pair of minimums, so only edges between such vertices go into the next iteration.
    """
    scratch = Scratch(edges.sparkSession)
    edges, edge_count = scratch.save_measured(
        "edges", edges.select("src", "dst").distinct(), F.count("*")
    )
    component_dfs = []
    while True:
        ranks = scratch.save(
            f"ranks{len(component_dfs)}",
            _propagate_min_ranks(edges, len(component_dfs), scratch),
        )
        ranks_match = F.col("upstream") == F.col("downstream")
        component_dfs.append(
            ranks.filter(ranks_match).select("id", F.col("upstream").alias("component"))
        )
        classes = ranks.filter(~ranks_match).select(
            "id", F.struct("upstream", "downstream").alias("class")
        )
        intra_class_edges = (
            with_vertex_attributes(edges, classes)
            .filter(F.col("src_class") == F.col("dst_class"))
            .select("src", "dst")
        )
        previous_edge_count = edge_count
        edges, edge_count = scratch.save_measured(
            "edges", intra_class_edges, F.count("*")
        )
        if edge_count > previous_edge_count / 2:
            edges, edge_count = scratch.save_measured(
                "edges", _trim_acyclic_chains(edges), F.count("*")
            )
        if not edge_count:
            return reduce(DataFrame.unionByName, component_dfs)


def with_vertex_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `vertices` (one row per `id`) to both endpoints of each edge, prefixing its columns with `src_` and `dst_`."""
    joined = edges
    for endpoint in ("src", "dst"):
        prefixed = vertices.toDF(
            *[
                endpoint if column == "id" else f"{endpoint}_{column}"
                for column in vertices.columns
            ]
        )
        joined = lookup_join(
            joined, prefixed, [endpoint], how, HotKeys(edges, endpoint)
        )
    return joined


def _find_unconverged_vertices(pairs: DataFrame) -> DataFrame:
    """Return each `id` that is neither the root nor a leaf of a star, with its minimum neighbour as `least`.

    This set shrinks quickly, so later iterations can join against it without shuffling the pairs.
    """
    endpoints = pairs.select(F.explode(F.array("high", "low")).alias("id"), "low")
    vertex_stats = endpoints.groupBy("id").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    return vertex_stats.filter(
        (F.col("least") < F.col("id")) & (F.col("degree") > 1)
    ).drop("degree")


def _large_star(
    pairs: DataFrame, unconverged: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Connect each vertex's larger neighbours to its minimum neighbour."""
    joined = lookup_join(
        pairs, unconverged.withColumnRenamed("id", "low"), ["low"], hot=hot_keys
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    min_neighbours = pairs.groupBy("high").agg(F.min("low").alias("least"))
    leaf = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        lookup_join(pairs, min_neighbours, ["high"], "inner", hot_keys)
        .select(leaf, "least")
        .toDF("high", "low")
        .distinct()
    )


def _trim_acyclic_chains(edges: DataFrame) -> DataFrame:
    """Prune chains of in-degree-1 vertices that start at a vertex with no incoming edges; they cannot be on a cycle.

    An iteration only splits such a chain into a few pieces, so pruning helps when convergence is slow.
    """
    in_degrees = edges.groupBy("dst").agg(
        F.count("*").alias("ways"), F.min("src").alias("src")
    )
    chains = connected_components(in_degrees.filter(F.col("ways") == 1))
    acyclic_chains = chains.join(
        in_degrees.select(F.col("dst").alias("id")), "id", "left_anti"
    ).select("component")
    pruned_vertices = lookup_join(
        chains, acyclic_chains, ["component"], "left_semi"
    ).select(F.col("id").alias("src"))
    return lookup_join(edges, pruned_vertices, ["src"], "left_anti")


def _propagate_min_ranks(
    edges: DataFrame, iteration: int, scratch: Scratch
) -> DataFrame:
    """Compute each vertex's minimum `upstream` and `downstream` rank in one propagation over the graph and its reverse.

    Only vertices with both incoming and outgoing edges can be on a cycle, so only those are ranked.
    """

    def build_vertex(forward: bool, id_column: str):
        return F.struct(F.lit(forward).alias("forward"), F.col(id_column).alias("id"))

    combined_edges = edges.select(
        build_vertex(True, "src").alias("src"), build_vertex(True, "dst").alias("dst")
    ).unionByName(
        edges.select(
            build_vertex(False, "dst").alias("src"),
            build_vertex(False, "src").alias("dst"),
        )
    )
    src_ids, dst_ids = (
        edges.select(F.col(endpoint).alias("id")).distinct()
        for endpoint in ("src", "dst")
    )
    cycle_candidates = src_ids.join(dst_ids, "id")
    # xxhash64 is one-to-one on 64-bit integers, so no two ids share a rank.
    seeds = cycle_candidates.select(
        F.xxhash64(F.lit(iteration), "id").alias("label"),
        F.explode(F.array(build_vertex(True, "id"), build_vertex(False, "id"))).alias(
            "vertex"
        ),
    )
    is_forward = F.col("vertex.forward")
    return (
        propagate_min_labels(combined_edges, seeds, Travel(F.col("label")), scratch)
        .groupBy(F.col("vertex.id").alias("id"))
        .agg(
            F.min(F.when(is_forward, F.col("label"))).alias("upstream"),
            F.min(F.when(~is_forward, F.col("label"))).alias("downstream"),
        )
    )
