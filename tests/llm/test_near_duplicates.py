"""Tests for near-duplicate detection: unbiased BagMinHash, exact Jaccard similarity, and clusters vs. brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bursar.llm import jobs, near_duplicates
from bursar.llm.bag_minhash import compute_signatures
from bursar.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from bursar.llm.pools import BlockLimits
from bursar.llm.recipe import read_table
from bursar.llm.shingles import build_shingle_bags, weighted_jaccard
from bursar.llm.tiles import compute_prefix_keys
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, sample_dir


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def jaccard_similarity(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in bags}
    for left, right in combinations(bags, 2):
        if (
            cluster_ids[left] != cluster_ids[right]
            and jaccard_similarity(bags[left], bags[right]) >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return sorted((doc_id, cluster_ids[doc_id]) for doc_id, _ in rows)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 60, [1] * 45),
        ([1], [3]),
        ([5, 2, 9], [7, 2, 3]),
        ([1000, 1, 1], [700, 1, 90]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    texts = [
        " ".join(f"w{i} " * weight for i, weight in enumerate(weights))
        for weights in (first, second)
    ]
    left_signature, right_signature = compute_signatures(
        build_shingle_bags(pa.array(texts), 1), slots=20_000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        jaccard_similarity(count_shingles(texts[0], 1), count_shingles(texts[1], 1)),
        abs=0.012,
    )


def test_signature_is_independent_of_other_texts_in_batch(dice):
    texts = pa.array([generate_text(dice, num_words) for num_words in (0, 3, 40, 2000)])
    individual_signatures = [
        compute_signatures(build_shingle_bags(texts[i : i + 1], 5), 64)[0]
        for i in range(4)
    ]
    assert (
        compute_signatures(build_shingle_bags(texts, 5), 64) == individual_signatures
    ).all()


@given(st.lists(st.text("ab \n", max_size=30), min_size=2, max_size=5))
def test_weighted_jaccard_is_exact(texts):
    all_rows_mask = np.ones(len(texts), bool)
    expected = [
        [
            jaccard_similarity(count_shingles(left, 2), count_shingles(right, 2))
            for right in texts
        ]
        for left in texts
    ]
    assert (
        weighted_jaccard(
            build_shingle_bags(pa.array(texts), 2), all_rows_mask, all_rows_mask
        ).tolist()
        == expected
    )


@given(
    st.lists(
        st.tuples(st.text("abcdef", min_size=4, max_size=12), st.booleans()),
        min_size=2,
        max_size=12,
    )
)
def test_similar_texts_share_prefix_key_for_any_reference_sample(members):
    texts = [" ".join(letters) for letters, _ in members]
    sample_mask = np.array([sampled for _, sampled in members])
    bags = build_shingle_bags(pa.array(texts), 1)
    for threshold in (0.5, 0.8):
        keys = compute_prefix_keys(
            bags, sample_mask, bags.sizes.min(), threshold, common_key=-1
        ).to_pylist()
        for (left, left_keys), (right, right_keys) in combinations(zip(texts, keys), 2):
            assert (
                set(left_keys) & set(right_keys)
                or jaccard_similarity(count_shingles(left, 1), count_shingles(right, 1))
                < threshold
            )


def test_sample_clusters_match_brute_force(spark):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        jobs.duplicate_clusters(spark, sample_dir("sf0.001")), "doc_id", "cluster_id"
    )
    assert actual == brute_force_clusters(rows) and any(
        doc_id != cluster_id for doc_id, cluster_id in actual
    )


@pytest.mark.parametrize("max_splits", [0, 2])
def test_clusters_skewed_groups_chains_and_shared_passages_in_small_blocks(
    spark, dice, as_if_huge, max_splits
):
    original = generate_text(dice, 120)
    passage = generate_text(dice, 100)
    chain = [generate_text(dice, 100)]
    while len(chain) < 25:
        chain.append(apply_random_edits(dice, chain[-1], 2))
    texts_with_passage = [
        f"{passage} {generate_text(dice, dice.randrange(10, 45))}" for _ in range(80)
    ]
    texts = [
        *[original] * 120,
        *[apply_random_edits(dice, original, dice.randrange(1, 5)) for _ in range(80)],
        *chain,
        *texts_with_passage,
        *[apply_random_edits(dice, text, 2) for text in texts_with_passage[:20]],
    ]
    rows = list(enumerate(dice.sample(texts, len(texts))))
    small_block_config = SimilarityConfig(
        max_splits=max_splits, blocks=BlockLimits(texts=8, paired=2)
    )
    clusters_df = near_duplicate_clusters(
        make_df(spark, "documents", rows), small_block_config
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "cluster_id"
    ) == brute_force_clusters(rows)


def test_shared_boilerplate_does_not_trigger_pairwise_comparisons(
    spark, dice, monkeypatch
):
    original_examine_tiles = near_duplicates.examine_tiles
    pairwise_row_counts = []

    def spy_examine_tiles(assignments_df, *args):
        pairwise_row_counts.append(assignments_df.filter("NOT split").count())
        return original_examine_tiles(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "examine_tiles", spy_examine_tiles)
    passage = generate_text(dice, 100)
    rows = [
        (doc_id, f"{passage} own{doc_id} {generate_text(dice, 19)}")
        for doc_id in range(1500)
    ]
    clusters_df = near_duplicate_clusters(
        make_df(spark, "documents", rows),
        SimilarityConfig(blocks=BlockLimits(texts=16)),
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "cluster_id") == [
        (doc_id, doc_id) for doc_id, _ in rows
    ]
    assert pairwise_row_counts == [0, 0]


def test_handles_threshold_boundary_shingle_weights_and_edge_case_texts(spark, dice):
    words = [f"w{i}" for i in range(54)]
    long_prefix = generate_text(dice, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words),
        "\n".join(words[:44]),  # Similarity to the previous text is exactly 0.8
        " ".join(words[11:]),  # One shingle below the threshold
        "a b c " * 20,
        "a b c " * 40,  # Same shingle set at twice the frequency
        f"{long_prefix} {generate_text(dice, 10_000)}",
        f"{long_prefix} {generate_text(dice, 10_000)}",  # Differs only after a long common prefix
    ]
    rows = [*enumerate(texts), (4, "one")]
    actual = collect_sorted_rows(
        near_duplicate_clusters(make_df(spark, "documents", rows)),
        "doc_id",
        "cluster_id",
    )
    assert actual == brute_force_clusters(rows)
    assert [pair for pair in actual if pair[0] != pair[1]] == [(1, 0), (2, 0), (10, 9)]


def test_deduplication_keeps_one_full_row_per_cluster(spark, dice):
    text = generate_text(dice, 200)
    other_text = generate_text(dice, 200)
    rows = [
        (5, text, "a"),
        (3, apply_random_edits(dice, text, 1), "b"),
        (None, text, "c"),
        *[(None, other_text, "d")] * 2,
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [*rows, rows[1]]),
        "digest size buckets node text_key row stays",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source", "row") == [
        (3, "b", "clash"),
        (8, None, "clash"),
        (None, "d", "clash"),
    ]
