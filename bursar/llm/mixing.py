"""Resample sources to match target weights, using only DataFrame operations.

A source's target gives each of its documents an expected number of copies, such as 1.4. The integer
part is guaranteed. The fractional part is rounded by the pivotal method of Deville and Tillé (1998),
which transfers probability between two documents until one reaches 0 or 1. This preserves each document's
inclusion probability and, unlike independent Bernoulli sampling, the source's total word count.
Documents are sampled in small groups, and each group passes its one undecided document up a reduction tree.
The document left at a source's root is rounded deterministically to whichever result is closer to the target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.rows import document_key, deduplicate_by_key, with_copy_numbers
from bursar.llm.words import WORD_PATTERN
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.sources.scratch import Scratch

_SOURCE_COLUMNS = ("source_key", "source_size", "target", "rate")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 32,
) -> DataFrame:
    """Compute how many copies to sample of each row in `docs`, which must have `doc_id`, `source` and `text`.

    A total of `budget` times the corpus word count is allocated in proportion to each `source`'s `weight`
    in `weights`. Targets are capped at `max_copies` times the source size, and the excess is redistributed.
    The result has `doc_id`, `source`, `size` in words, `source_size`, the source's `target`, `copies`,
    `taken` (words sampled), and the `identity` and `ticket` columns that `apply_mix` needs. Each source ends
    up within half a document of its target. The plan is deterministic for a seed, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Sources without a positive weight and texts with
    no words get no copies, and texts are never split or truncated. An exact half rounds down. Duplicate
    rows are rounded separately. Empty input gives an empty plan. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    scratch = Scratch(docs.sparkSession)
    word_counts = docs.select(
        document_key().alias("identity"),
        F.struct("source").alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    sizes = scratch.save("sizes", word_counts)
    targets = _compute_source_targets(sizes, weights, budget, max_copies).withColumn(
        "leaves", F.ceil(F.col("rows") / fan_in)
    )
    targets, max_leaves = scratch.save_measured("targets", targets, F.max("leaves"))

    row_hash = F.xxhash64(F.lit(seed), "identity", "copy")
    mass = F.col("rate") % 1 * F.col("size")
    undecided = lookup_join(
        with_copy_numbers(sizes),
        targets,
        ["source_key"],
        "inner",
        HotKeys(sizes, "source_key"),
    ).select(
        *_SOURCE_COLUMNS,
        F.pmod(row_hash, F.col("leaves")).alias("node"),
        F.struct(
            row_hash.alias("ticket"), "identity", "size", mass.alias("mass")
        ).alias("doc"),
    )
    # A decided document's mass is 0 or its full size; each source's last one is rounded to the nearer of the two.
    extra_copy = (2 * F.col("doc.mass") > F.col("doc.size")).cast("long")
    copies = F.when(F.col("doc.size") > 0, F.floor("rate") + extra_copy).otherwise(0)
    return _reduce_tree(undecided, max_leaves or 1, fan_in, scratch).select(
        "doc.identity.doc_id",
        "source_key.source",
        "doc.size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("doc.size")).alias("taken"),
        "doc.identity",
        "doc.ticket",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` as specified by `plan`, keeping all columns. The texts are shuffled once.

    Rows with the same id, source and text are treated as interchangeable.
    """
    # Keep `ticket` to distinguish duplicate rows, so that salting can spread them across partitions.
    sampled = plan.filter(F.col("copies") > 0).select("identity", "ticket", "copies")
    joined = lookup_join(
        sampled,
        deduplicate_by_key(plan.schema["identity"], document_key(), docs),
        ["identity"],
        "inner",
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` and `rate` (copies per document). The windows hold one row per source.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming all preceding sources are
    capped gives a candidate level (words per unit of weight) for the rest, and the true level is the maximum.
    """
    weight = F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
        .join(
            weights.groupBy(F.struct("source").alias("source_key")).agg(weight),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    cap = F.col("source_size") * max_copies
    sort_key = F.struct(F.col("weight") == 0, F.try_divide(cap, "weight"), "source_key")
    preceding_window = Window.orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Sum in reverse order, because Spark recomputes an unbounded-following frame for every row.
    remaining_window = Window.orderBy(sort_key.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    global_window = Window.partitionBy()
    remaining_budget = budget * F.sum("source_size").over(global_window) - F.coalesce(
        F.sum(cap).over(preceding_window), F.lit(0)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return (
        sources.withColumn(
            "level",
            F.try_divide(remaining_budget, F.sum("weight").over(remaining_window)),
        )
        .select(
            "source_key",
            "source_size",
            "rows",
            F.least(cap, level * F.col("weight")).alias("target"),
        )
        .withColumn(
            "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
    )


def _reduce_tree(
    undecided: DataFrame, n_nodes: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Return each `doc` with its final mass. Tree nodes hold about `fan_in` documents regardless of source size."""
    decided = []
    while True:
        level = len(decided)
        groups = undecided.groupBy(*_SOURCE_COLUMNS, "node").agg(
            F.sort_array(F.collect_list("doc")).alias("docs")
        )
        groups = scratch.save(
            f"level{level}",
            groups.select(
                *_SOURCE_COLUMNS,
                "node",
                _pivotal_sample(F.col("docs"), level).alias("end"),
            ),
        )
        decided.append(
            groups.select(*_SOURCE_COLUMNS, F.explode("end.decided").alias("doc"))
        )
        parent = F.expr(f"node div {fan_in}")
        undecided = groups.select(
            *_SOURCE_COLUMNS, parent.alias("node"), F.col("end.undecided").alias("doc")
        )
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, decided, undecided.drop("node"))
        n_nodes = -(-n_nodes // fan_in)


def _pivotal_sample(docs: Column, level: int) -> Column:
    """Run sequential pivotal sampling, returning the `decided` documents and the one still `undecided`.

    A document's `mass` is its probability of an extra copy times its size, so transferring mass preserves
    the expected word count. Transfer probabilities leave each document's expected mass unchanged.
    """

    def pivot_step(acc: Column, second: Column) -> Column:
        first = acc["undecided"]
        total_mass = first["mass"] + second["mass"]
        max_mass = F.least(first["size"], total_mass)
        min_mass = F.greatest(total_mass - second["size"], F.lit(0.0))
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64(second["ticket"], F.lit(level)), 11
        ) / float(2**53)

        def build_state(
            decided_doc: Column, mass: Column, undecided_doc: Column
        ) -> Column:
            return F.struct(
                undecided_doc.withField("mass", total_mass - mass).alias("undecided"),
                F.concat(
                    acc["decided"],
                    F.array(decided_doc.withField("mass", mass.cast("double"))),
                ).alias("decided"),
            )

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            receiver_full = build_state(receiver, receiver["size"], donor)
            donor_empty = build_state(donor, F.lit(0), receiver)
            return F.when(total_mass >= receiver["size"], receiver_full).otherwise(
                donor_empty
            )

        first_receives = uniform_draw * (max_mass - min_mass) < first["mass"] - min_mass
        return F.when(first_receives, transfer_mass(first, second)).otherwise(
            transfer_mass(second, first)
        )

    initial_state = F.struct(
        docs[0].alias("undecided"), F.slice(docs, 1, 0).alias("decided")
    )
    return F.aggregate(F.slice(docs, 2, F.size(docs)), initial_state, pivot_step)
