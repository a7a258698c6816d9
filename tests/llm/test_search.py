"""Tests for exact top-k search: agreement with brute force, cover tree invariants, and pruning."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from bursar.llm import jobs
from bursar.llm.cover_tree import CoverTree, DualTreeSearch
from bursar.llm.search import top_inner_products
from tests.llm.support import (
    assert_matches_corpus_sql,
    make_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def make_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dim))
    centres *= 500 / np.linalg.norm(centres, axis=1, keepdims=True)
    return np.round(
        centres[rng.integers(30, size=count)] + rng.normal(0, 3, (count, dim))
    )


def test_search_matches_sql_on_sample_embeddings(spark):
    result = jobs.nearest_embeddings(spark, sample_dir("sf0.1"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_corpus_sql(result, sample_dir("sf0.1"), "nearest_embeddings")


@pytest.mark.parametrize(
    "vectors",
    [
        make_clustered_vectors(600, 8),
        np.random.default_rng(1).integers(-1, 2, (600, 3)),
        np.zeros((600, 2)),
    ],
    ids=["clustered", "many ties", "all alike"],
)
def test_blockwise_tree_search_matches_brute_force(spark, vectors):
    embeddings = make_df(spark, "embeddings", enumerate(vectors.tolist()))
    result = top_inner_products(
        embeddings.filter("vec_id % 3 = 0"),
        embeddings,
        k=7,
        block_rows=150,
        leaf_size=4,
    )
    assert collect_sorted_rows(result) == brute_force_knn(vectors, range(0, 600, 3), 7)


def test_tree_satisfies_covering_and_separation_invariants():
    points = make_clustered_vectors(1000, 5)
    tree = CoverTree(points, leaf_size=8)
    assert sorted(tree.rows(np.flatnonzero(tree.is_leaf))) == list(range(1000))
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert np.linalg.norm(
            points[tree.rows([node])] - centre, axis=1
        ).max() == pytest.approx(radius)
        if len(children := tree.children([node])):
            assert (tree.centres[children[0]] == centre).all()
            min_separation = min(
                np.linalg.norm(left - right)
                for left, right in combinations(tree.centres[children], 2)
            )
            assert min_separation >= tree.radii[children].max()


@pytest.mark.parametrize("width", [4, 64])
def test_radii_halve_per_level_and_search_is_exact_across_dimensions(width):
    points = np.round(np.random.default_rng(2).normal(0, 20, (1500, width)))
    ids = np.arange(1500)
    tree = CoverTree(points, leaf_size=16)
    for node in np.flatnonzero(~tree.is_leaf):
        assert tree.radii[tree.children([node])].max() <= tree.radii[node] / 2
    search = DualTreeSearch(CoverTree(points[:200], 16), tree, ids, None, 5)
    assert (
        search.ids == np.argsort(-points[:200] @ points.T, axis=1, kind="stable")[:, :5]
    ).all()


def test_search_prunes_clustered_data_and_stays_exact():
    points = make_clustered_vectors(6000, 32)
    ids = np.arange(6000)
    search = DualTreeSearch(
        CoverTree(points[:600], 16), CoverTree(points, 16), ids, ids[:600], 5
    )
    assert search.products < 0.15 * 600 * 6000
    scores = points[:600] @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert (search.ids == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [None, 1],
        [float("nan"), 1],
        [1, float("inf")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, -0.01]),
        (1, [0.5, 1]),
        (2, [1]),
        (3, []),
        *zip(range(20, 120, 20), invalid_vectors),
        (None, [9, 9]),
    ]
    result = jobs.nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 64 * 64),
        (0, 2, 1, 64 * 32 - 64),
        (0, 3, 3, 0),
    ]


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    embeddings = with_conflicting_columns(
        make_df(spark, "embeddings", [(1, [2]), (2, [3])] * 2),
        "score rank query_id serial data_block",
    )
    assert collect_sorted_rows(
        top_inner_products(embeddings.filter("vec_id = 1"), embeddings, k=3)
    ) == [(1, 1, 2, 6), (1, 2, 2, 6)]
    with_self_matches = top_inner_products(
        embeddings.filter("vec_id = 1"), embeddings, k=3, exclude_own=False
    )
    assert collect_sorted_rows(with_self_matches, "rank", "vec_id") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
