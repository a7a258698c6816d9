"""Vectorized word splitting for a chunk of texts, without allocating a Python object per word.

Words are dictionary-encoded against a per-chunk vocabulary, so anything that depends only on the
word itself is computed once per distinct word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from bursar.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    flatten,
    parent_indices,
    mix64,
    segment_sums,
)

# Unless an operator specifies otherwise, a word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


IS_WORD_BYTE = ~byte_mask(WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order. Text `i` spans words `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray  # each word's index into `vocabulary`
    starts: np.ndarray  # each word's start offset in the concatenated texts
    owner: np.ndarray  # index of the text containing each word
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum `vocab_values`, one integer per vocabulary entry, over the words of each text."""
        return segment_sums(vocab_values[self.ids], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that lies within a single text."""
        end_text_ids = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)


def split_runs(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """Split texts, given as bytes or code points, into maximal runs of one character class. Class 0 is a delimiter."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = classes[1:] != classes[:-1]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    runs = np.flatnonzero(classes[splits[:-1]])
    starts = splits[runs]
    dict_encoded = to_binary_array(
        data[classes.astype(bool)], lengths_to_offsets(splits[runs + 1] - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    ids = dict_encoded.indices.to_numpy().astype(np.int64)
    return Words(
        ids,
        starts,
        parent_indices(np.diff(word_offsets)),
        word_offsets,
        dict_encoded.dictionary,
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words as defined by `WORD_PATTERN`."""
    data, offsets = flatten(texts)
    return split_runs(data, offsets, IS_WORD_BYTE[data])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every sliding window of `size` values, indexed by start position."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = np.full(n_windows, size, np.uint64)
    for shift in range(size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)
