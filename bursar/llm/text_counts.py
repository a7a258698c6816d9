"""Exact text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bursar.llm.arrays import flatten, segment_sums
from bursar.llm.batches import map_texts, with_struct_fields
from bursar.llm.words import IS_WORD_BYTE, Words, byte_mask, split_runs, split_words

# Characters that indicate leftover markup or spam.
SYMBOLS = "#*$%&|<>"

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_punctuation": "ASCII punctuation of any kind",
    "n_upper_words": "words with a capital and no small letter",
    "n_short_words": "words of at most three code points",
    "n_distinct_words": "different words",
    "n_doubled_words": "words equal to the word before",
    "n_repeat_words": "words in a window of three that occurs more than once, the first time included",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier line",
}
COUNT_SCHEMA = pa.schema(dict.fromkeys(COUNTS, pa.int64()))

_IS_SYMBOL = byte_mask(SYMBOLS)
_IS_PUNCTUATION = byte_mask(string.punctuation)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` columns for the full `text`, replacing existing ones. All counts are 0 for a null text."""
    return with_struct_fields(docs, map_texts("text", count_texts, COUNT_SCHEMA))


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for a chunk of texts."""
    words = split_words(texts)
    vocabulary = words.vocabulary.view(pa.large_string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    bigram_starts = words.window_starts(2)
    doubled_starts = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]

    data, offsets = flatten(texts)
    lines = split_runs(data, offsets, data != ord("\n"))
    has_word = _count_bytes(lines, IS_WORD_BYTE) > 0
    n_lines = lines.total(has_word)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(_count_bytes(words, _IS_SYMBOL)),
        "n_punctuation": words.total(_count_bytes(words, _IS_PUNCTUATION)),
        "n_upper_words": words.total(
            pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
        ),
        "n_short_words": words.total(lengths <= 3),
        "n_distinct_words": _count_distinct(words, np.ones(len(vocabulary), bool)),
        "n_doubled_words": np.bincount(
            words.owner[doubled_starts], minlength=len(texts)
        ),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - _count_distinct(lines, has_word),
    }


def _count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count the bytes selected by `mask` in each vocabulary entry."""
    data, offsets = flatten(words.vocabulary)
    return np.diff(np.searchsorted(np.flatnonzero(mask[data]), offsets))


def _count_distinct(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count the distinct vocabulary entries selected by `mask` in each text."""
    # Keys sort by text index first, so `words.bounds` remains valid.
    keys = np.sort(words.owner << 32 | words.ids)
    return segment_sums(
        (np.diff(keys, prepend=-1) != 0) & mask[keys & 0xFFFFFFFF], words.bounds
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by trigrams that repeat within a text, prefiltering on the leading bigram."""
    starts = words.window_starts(3)
    prefix_ids = words.owner[starts] * len(words.vocabulary) + words.ids[starts]
    for shift in (1, 2):
        ngram_keys = prefix_ids * len(words.vocabulary) + words.ids[starts + shift]
        _, prefix_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.bounds)
