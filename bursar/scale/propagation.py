"""Label propagation over directed edges, assigning each vertex the minimum label that can reach it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import fits_broadcast, lookup_join, prefilter_by_keys
from bursar.sources.scratch import Scratch

# Most graphs converge within a few passes. Labels still changing after that are on long chains, so
# from then on pointer jumping halves the chains at regular intervals.
_PLAIN_PASSES = 10
_PASSES_PER_HALVING = 2


@dataclass(frozen=True, eq=False)
class Travel:
    """How a label propagates along an edge. A rule must never decrease a label or reverse the order of two labels.

    `arrival` computes the destination label from `label` and the edge's columns, or null if it is blocked.
    `chained` gives the columns to update when an edge is merged with its predecessor, `before`.
    `chainable` indicates whether any label could traverse both edges in sequence.
    """

    arrival: Column
    chained: Mapping[str, Column] = field(default_factory=dict)
    chainable: Column | bool = True


def propagate_min_labels(
    edges: DataFrame, seeds: DataFrame, rule: Travel, scratch: Scratch
) -> DataFrame:
    """Return the minimum `label` of every `vertex` reachable from `seeds` along `edges`, from `src` to `dst`.

    `edges` should be materialized and unique by (`src`, `dst`). Each pass propagates the labels that
    changed in the previous pass and writes only its own changes. The result is stored in `scratch`
    and remains valid until `scratch` is reused for another propagation.
    """
    pass_tables = ["labels0"]
    frontier, changed_count = scratch.save_measured(
        pass_tables[0], _get_min_labels(seeds), F.count("*")
    )
    known_labels = frontier
    hot = HotKeys(edges, "src")
    while changed_count:
        if (
            len(pass_tables) > _PLAIN_PASSES
            and len(pass_tables) % _PASSES_PER_HALVING == 0
        ):
            active_edges = scratch.save(
                "unsettled", _prune_converged_edges(edges, known_labels, frontier)
            )
            edges = scratch.save("shortened", _shortcut_chains(active_edges, rule, hot))
            hot = HotKeys(edges, "src")
            # Reset the frontier, because no labels have propagated along the new edges yet.
            frontier = _get_min_labels(
                prefilter_by_keys(
                    known_labels, edges.select(F.col("src").alias("vertex")), "vertex"
                )
            )
        messages = lookup_join(
            edges, frontier.withColumnRenamed("vertex", "src"), ["src"], "inner", hot
        )
        candidates = _get_min_labels(
            messages.select(
                F.col("dst").alias("vertex"), rule.arrival.alias("label")
            ).dropna()
        )
        pass_tables.append(f"labels{len(pass_tables)}")
        frontier, changed_count = scratch.save_measured(
            pass_tables[-1],
            _filter_improved_labels(candidates, known_labels, scratch),
            F.count("*"),
        )
        known_labels = scratch.together(frontier, *pass_tables)
    labels = scratch.save("labels", _get_min_labels(known_labels))
    scratch.discard("unsettled", "shortened", "offers", *pass_tables)
    return labels


def _get_min_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("vertex").agg(F.min("label").alias("label"))


def _filter_improved_labels(
    candidates: DataFrame, known_labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep candidates smaller than every known label of their vertex. A small candidate set avoids a shuffle."""
    if not fits_broadcast(known_labels):
        candidates = scratch.save("offers", candidates)
        known_labels = prefilter_by_keys(known_labels, candidates, "vertex")
    not_improved = (F.col("vertex") == F.col("holder")) & (
        F.col("held") <= F.col("label")
    )
    return candidates.join(
        known_labels.toDF("holder", "held"), not_improved, "left_anti"
    )


def _prune_converged_edges(
    edges: DataFrame, known_labels: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Drop edges into converged vertices, whose label is final because no frontier label is smaller."""
    converged = known_labels.filter(
        F.col("label") <= frontier.select(F.min("label")).scalar()
    )
    return lookup_join(
        edges, converged.select(F.col("vertex").alias("dst")), ["dst"], "left_anti"
    ).select(edges.columns)


def _shortcut_chains(edges: DataFrame, rule: Travel, hot: HotKeys) -> DataFrame:
    """Move an edge's source to its predecessor if the source has one incoming edge, ignoring the reverse edge.

    Any future label at the source that could improve the destination must arrive through that incoming
    edge. This pointer jumping therefore preserves the final labels and halves the length of directed
    and bidirectional chains without adding edges.
    """
    edge = F.struct(*edges.columns)
    low_in_degree = (
        edges.groupBy("dst")
        .agg(
            F.count("*").alias("ways"),
            F.min(edge).alias("first"),
            F.max(edge).alias("second"),
        )
        .filter(F.col("ways") <= 2)
        .withColumnRenamed("dst", "src")
    )
    use_first = (F.col("ways") == 1) | (F.col("second.src") == F.col("dst"))
    prev_edge = F.when(use_first, F.col("first")).when(
        F.col("first.src") == F.col("dst"), F.col("second")
    )
    is_unchanged = F.col("before").isNull()
    shortcut_cols = {"src": F.col("before.src"), **rule.chained}
    return (
        lookup_join(edges, low_in_degree, ["src"], hot=hot)
        .withColumn("before", prev_edge)
        .filter(is_unchanged | rule.chainable)
        .withColumns(
            {
                name: F.when(is_unchanged, F.col(name)).otherwise(value)
                for name, value in shortcut_cols.items()
            }
        )
        .filter(F.col("src") != F.col("dst"))
        .select(edges.columns)
        .distinct()
    )
