"""Weighted PageRank with a guaranteed relative error bound at every vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, salted_join
from bursar.sources.scratch import Scratch

_STEPS_PER_PASS = 6
_PASS_TO_EXTRAPOLATE = 2


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the `rank` of each vertex `id`. Edges must be unique by (`src`, `dst`) with a positive `weight`.

    Dangling vertices distribute their rank evenly across all vertices. That only rescales the solution
    of `score = 1 + damping * inflow`, so this simpler system is solved instead, avoiding a global sum
    per step, and the scores are normalized to sum to 1 at the end.

    Each pass maps scores to `first + A * scores`, where `first` is the result of one pass from zero and
    A is non-negative. If a pass changes every score by at most e times its `first`, then every score
    has a relative error of at most e. Normalization can double that error.
    """
    scratch = Scratch(edges.sparkSession)
    out_weights = edges.groupBy("src").agg(F.sum("weight").cast("double").alias("sent"))
    damped_weight = F.col("weight").cast("double") / F.col("sent") * damping
    transitions = scratch.save(
        "edges",
        lookup_join(edges, out_weights, ["src"], "inner").select(
            "src", "dst", damped_weight.alias("share")
        ),
    )
    base_scores = (
        transitions.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .withColumn("score", F.lit(1.0))
    )
    base_scores = scratch.save("ones", base_scores)
    hot_keys = HotKeys(transitions, "src")

    def iterate_scores(scores: DataFrame, steps: int) -> DataFrame:
        # A shuffle join lets every step in a pass reuse the same shuffle of the edges.
        for _ in range(steps):
            src_scores = scores.select(F.col("id").alias("src"), "score").hint(
                "shuffle_hash"
            )
            inflow = salted_join(
                transitions, src_scores, ["src"], "inner", hot_keys
            ).select("dst", F.col("score") * F.col("share"))
            scores = (
                base_scores.union(inflow)
                .groupBy("id")
                .agg(F.sum("score").alias("score"))
            )
        return scores

    state = prev_state = scratch.save(
        "state",
        iterate_scores(base_scores, _STEPS_PER_PASS - 1).withColumn(
            "first", F.col("score")
        ),
    )
    delta = F.col("score") - F.col("before")
    pass_count = 1
    while True:
        next_state = iterate_scores(prev_state, _STEPS_PER_PASS).join(
            prev_state.select("id", "first", F.col("score").alias("before")), "id"
        )
        state, residual = scratch.save_measured(
            "state", next_state, F.max(F.abs(delta) / F.col("first"))
        )
        if residual is None or residual <= tolerance / (2 + tolerance):
            break
        pass_count += 1
        prev_state = state
        if pass_count == _PASS_TO_EXTRAPOLATE:
            # The dominant error term decays by the damping factor per step, so extrapolate to the limit.
            decay = damping**_STEPS_PER_PASS
            prev_state = state.withColumn(
                "score", F.col("score") + delta * (decay / (1 - decay))
            )
    scratch.discard("edges", "ones")
    return state.select(
        "id", (F.col("score") / state.select(F.sum("score")).scalar()).alias("rank")
    )
