"""Similarity comparisons within a *tile*: a pair of text blocks from the same candidate pool.

A regular tile compares its two blocks and emits only the edges needed to connect similar texts.
A tile of an oversized pool compares its members with the pivot only, and assigns each finer bucket
keys using the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006): two texts that overlap in at least n shingles must share one outside their last n - 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm.arrays import lengths_to_offsets, concat_ranges
from bursar.llm.shingles import ShingleBags, build_shingle_bags, weighted_jaccard

_NUMERIC_COLUMNS = ("node", "size", "group", "reach")
_MEMBER_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "buckets": pa.list_(pa.int64())}
)


def examine_tiles(seats: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Compare the texts in each tile. `seats` holds the tile assignments, with their `text` and `text_key`.

    Returns edges from `src` to `dst`, plus the new `group` and `buckets` of each member of a split pool.
    """

    def sort_and_process(tile: pa.Table) -> pa.Table:
        return _process_tile(tile.sort_by("text_key"), shingle_words, threshold)

    key = F.col("text_key")
    schema = seats.select(
        key.alias("src"), key.alias("dst"), *_NUMERIC_COLUMNS
    ).schema.toDDL()
    tiles = seats.withColumns(
        {"left": F.least("block", "against"), "right": F.greatest("block", "against")}
    )
    return tiles.groupBy("pool", "left", "right").applyInArrow(
        sort_and_process, f"{schema}, buckets array<long>"
    )


def refine_buckets(tile_results: DataFrame) -> DataFrame:
    """Merge the new `buckets` of each split-pool node and assign the `group` of its most central matching pivot."""
    members = tile_results.filter(F.col("buckets").isNotNull())
    return members.groupBy("node", "size").agg(
        F.max_by("group", F.struct("reach", "group")).alias("group"),
        F.array_distinct(F.flatten(F.collect_list("buckets"))).alias("buckets"),
    )


def _process_tile(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    pool, left, right, is_split = (
        tile[name][0].as_py() for name in ("pool", "left", "right", "split")
    )
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy()
    bags = build_shingle_bags(tile["text"].combine_chunks(), shingle_words)
    is_left = blocks == left
    is_right = blocks == right
    is_probe = is_left & (tile["node"].to_numpy() == pool) if is_split else is_left
    merged = _merge_groups(
        groups,
        is_probe,
        is_right,
        weighted_jaccard(bags, is_probe, is_right) >= threshold,
    )

    members = _MEMBER_SCHEMA.empty_table()
    if is_split:
        reach = np.where(merged == merged[is_probe][0], tile["reach"].to_numpy(), 0)
        buckets = compute_prefix_keys(
            bags, is_left, tile["smallest"][0].as_py(), threshold, common_key=pool
        )
        members = pa.table(
            [tile["node"], tile["size"], merged, reach, buckets], _MEMBER_SCHEMA
        ).filter(is_right)
    return pa.concat_tables(
        [_build_star_edges(tile["text_key"], groups, merged), members],
        promote_options="default",
    )


def _merge_groups(
    groups: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    is_similar: np.ndarray,
) -> np.ndarray:
    """Merge each left text's group with those of its similar right texts, and return every text's new group."""
    merged = groups.copy()
    right_indices = np.flatnonzero(is_right)
    for left_index, matches in zip(np.flatnonzero(is_left), is_similar):
        matched_groups = merged[right_indices[matches]]
        if (matched_groups != merged[left_index]).any():
            merged[np.isin(merged, matched_groups)] = merged[left_index]
    return merged


def _build_star_edges(
    sorted_keys: pa.ChunkedArray, groups: np.ndarray, merged: np.ndarray
) -> pa.Table:
    """Build edges from each merged group's minimum key to a representative of each of its other subgroups.

    This is the star shape that the connected components converge to.
    """
    representatives = np.sort(np.unique(groups, return_index=True)[1])
    _, first_indices, inverse = np.unique(
        merged[representatives], return_index=True, return_inverse=True
    )
    roots = representatives[first_indices[inverse]]
    return pa.table(
        {"src": sorted_keys.take(roots), "dst": sorted_keys.take(representatives)}
    ).filter(roots != representatives)


def compute_prefix_keys(
    bags: ShingleBags,
    in_sample: np.ndarray,
    min_size: int,
    threshold: float,
    common_key: int,
) -> pa.ListArray:
    """Compute prefix filter keys. Each text shares a key with every similar text of at least `min_size` shingles.

    Shingles found in two or more sampled texts are treated as common in the pool. They sort last in every
    text and all map to `common_key`, so a text only gets that key if they alone could make it match another.
    The filter is exact for any sample, provided all tiles of the pool use the same one.
    """
    text_ids, elements = bags.as_sets()
    sample_elements, doc_freqs = np.unique(
        elements[in_sample[text_ids]], return_counts=True
    )
    is_common = np.isin(elements, sample_elements[doc_freqs > 1])
    keys = np.where(is_common, common_key, elements.view(np.int64))[
        np.lexsort((elements, is_common, text_ids))
    ]

    min_match_size = np.maximum(min_size, threshold * bags.sizes)
    min_overlap = np.ceil(
        threshold / (1 + threshold) * (bags.sizes + min_match_size) - 1e-6
    ).astype(np.int64)
    n_rare = np.bincount(text_ids[~is_common], minlength=len(bags.sizes))
    lengths = np.minimum(bags.sizes - min_overlap, n_rare) + 1
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        keys[concat_ranges(lengths_to_offsets(bags.sizes)[:-1], lengths)],
    )
