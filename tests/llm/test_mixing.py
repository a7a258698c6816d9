"""Tests for source mixing: targets vs. iterative redistribution, pivotal rounding guarantees and edge cases."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bursar.llm import jobs
from bursar.llm.mixing import apply_mix, plan_mix
from bursar.llm.recipe import source_weights
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir, settings


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate targets by weight, capping each at 3x its source size and redistributing the excess until all fit."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_plan(plan: list) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_sample_sources_are_within_half_a_document_of_target(spark, whole_plan):
    plan_df = jobs.source_mix(spark, sample_dir("sf0.01"))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian", whole_plan(plan_df)
    )
    assert_valid_plan(plan_df.collect())


def test_handles_capped_sources_edge_case_texts_and_hot_key(
    spark, tmp_path, dice, as_if_huge
):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b c", "hot")
    ] * 400
    for source, count in {None: 30, "": 1, "Z": 12, "\uffff": 70, "𝒙": 400}.items():
        rows += [
            (len(rows) + i, "w " * dice.randrange(1, 30), source) for i in range(count)
        ]
    rows.append((-1, None, "wordless"))
    plan = jobs.source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_valid_plan(plan)


def test_sampling_rate_is_independent_of_document_size(spark):
    sizes = (1, 2, 5, 20, 40)
    docs_df = make_df(
        spark,
        "documents",
        [(i, "w " * sizes[i % 5], str(i // 500)) for i in range(10_000)],
    )
    equal_weights_df = docs_df.select("source", F.lit(1).alias("weight")).distinct()
    copies = np.array(
        collect_sorted_rows(
            plan_mix(docs_df, equal_weights_df, budget=1.3, fan_in=4),
            "doc_id",
            "copies",
        )
    )[:, 1].reshape(-1, 5)
    assert copies.mean(axis=0) == pytest.approx([1.3] * 5, abs=0.04)


def test_plan_depends_on_seed_but_not_partitioning(spark, dice):
    docs_df = make_df(
        spark, "documents", [(i % 90, "w " * (i % 9), str(i % 2)) for i in range(100)]
    )
    plans = [
        collect_sorted_rows(
            plan_mix(df, source_weights(df), seed=seed), "doc_id", "copies"
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_apply_mix_replicates_full_rows_and_shuffles_non_hot_keys_once(
    spark, as_if_huge, capsys
):
    rows = (
        [(doc_id, "a b", "big") for doc_id in range(20)]
        + [(None, "c", None)] * 4
        + [(30, "d", "unweighted")]
    )
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", rows), "size copies identity row copy serial weight"
    )
    plan_df = plan_mix(
        docs_df,
        spark.createDataFrame(
            [("big", 3.5), (None, 1.0)], "source string, weight double"
        ),
    )
    mixed_df = apply_mix(docs_df, plan_df)
    with settings(spark, {"bursar.hotKeys.minRows": "100"}):
        apply_mix(docs_df, plan_df).explain()
    assert (
        mixed_df.columns == docs_df.columns
        and capsys.readouterr().out.count("Exchange") == 2
    )
    text_counts = Counter(collect_sorted_rows(mixed_df, "text"))
    assert (
        text_counts[("c",)] == 10
        and text_counts[("a b",)] in (17, 18)
        and len(text_counts) == 2
    )
