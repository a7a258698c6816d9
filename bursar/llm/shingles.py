"""Bags (multisets) of word shingles and their exact weighted Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bursar.llm.arrays import GOLDEN_GAMMA, concat_ranges, mix64
from bursar.llm.words import split_words, hash_windows

# The text index and shingle hash are packed into 64 bits, so a single sort groups and counts them.
_HASH_BITS = 48
_COLUMN_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of each text and their occurrence counts."""

    owner: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray  # shingle count per text, including duplicates; never 0

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Convert bags to sets by numbering duplicates, and return the text index and hash of each occurrence."""
        ordinals = concat_ranges(0, self.weights).view(np.uint64)
        return (
            np.repeat(self.owner, self.weights),
            np.repeat(self.shingles, self.weights) + ordinals * GOLDEN_GAMMA,
        )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> ShingleBags:
    """Build shingle bags for up to 65,536 texts. A text with too few words, or none, becomes a single shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    starts = words.window_starts(shingle_words)
    counts = words.counts
    short_ids = np.flatnonzero(counts < shingle_words)
    short_hashes = np.zeros(len(short_ids), np.uint64)
    for pos in range(shingle_words - 1):
        has_word = counts[short_ids] > pos
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN_GAMMA
            + hashes[words.bounds[short_ids[has_word]] + pos]
        )
    text_ids = np.concatenate([words.owner[starts], short_ids]).view(np.uint64)
    shingles = np.concatenate(
        [hash_windows(hashes, shingle_words)[starts], mix64(short_hashes)]
    )
    keys, weights = np.unique(
        text_ids << _HASH_BITS | shingles >> (64 - _HASH_BITS), return_counts=True
    )
    sizes = np.maximum(counts - shingle_words + 1, 1)
    return ShingleBags(
        (keys >> _HASH_BITS).view(np.int64), keys & (2**_HASH_BITS - 1), weights, sizes
    )


def weighted_jaccard(
    bags: ShingleBags, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

    `left` and `right` are boolean masks over the texts. Intersection sizes come from a product of
    indicator matrices, which only need columns for elements present on both sides.
    """
    text_ids, elements = bags.as_sets()
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = (
        (counts > 1)
        & (np.bincount(inverse, left[text_ids]) > 0)
        & (np.bincount(inverse, right[text_ids]) > 0)
    )
    text_ids = text_ids[is_shared[inverse]]
    column_ids = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    n_columns = np.count_nonzero(is_shared)

    overlap = np.zeros((np.count_nonzero(left), np.count_nonzero(right)))
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (column_ids >= start) & (column_ids < start + _COLUMN_BATCH_SIZE)
        indicators = np.zeros(
            (len(left), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        indicators[text_ids[in_batch], column_ids[in_batch] - start] = 1
        overlap += indicators[left] @ indicators[right].T
    overlap[np.flatnonzero(left)[:, None] == np.flatnonzero(right)] = bags.sizes[
        left & right
    ]
    return overlap / (bags.sizes[left, None] + bags.sizes[right] - overlap)
