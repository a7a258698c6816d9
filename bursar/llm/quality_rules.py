"""Quality rules: length and repetition thresholds, plus a likelihood ratio measuring similarity to trusted text.

Unigrams and bigrams are hashed into buckets, as in Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023). One multinomial is fitted on trusted documents
and one on the whole corpus. A document's mean log-ratio per n-gram is then compared with a fixed
threshold, so filtering does not depend on random sampling or a quota.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.arrays import flatten
from bursar.llm.batches import (
    iter_chunk_slices,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from bursar.llm.text_counts import COUNT_SCHEMA, count_texts
from bursar.llm.words import IS_WORD_BYTE, byte_mask, split_runs, hash_windows

_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
# A token is a run of punctuation or a run of other characters. Tokens are case-sensitive.
_TOKEN_KINDS = IS_WORD_BYTE.astype(np.uint8) + byte_mask(string.punctuation)
_RESULT_SCHEMA = pa.schema(
    [
        *COUNT_SCHEMA,
        ("log_ratio", pa.float64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # N-grams must be at least about 0.6 times as likely in trusted text as in the corpus (geometric mean).
    min_log_ratio: float = -0.5


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_trusted: int = 500_000,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Return the log-ratio of each n-gram bucket's probability in the trusted documents to that in all `docs`.

    The full corpus is counted in one scan that shuffles only per-task totals. The trusted distribution
    is fitted on at most `max_trusted` of the `doc_id`s in `trusted_ids`, sampled by hash; this cap keeps
    them small enough to broadcast. `smoothing` is added to both a bucket's trusted count and the count
    expected from the corpus, so rare n-grams stay neutral. With no trusted text, all log-ratios are 0.
    """
    trusted_sample = _bounded_sample(
        trusted_ids.select("doc_id").distinct(), max_trusted
    )
    flagged_docs = docs.select("doc_id", "text").join(
        F.broadcast(trusted_sample.withColumn("found", F.lit(1))), "doc_id", "left"
    )
    bucket_counts = (
        flagged_docs.select(
            text_or_empty("text").alias("text"),
            F.col("found").isNotNull().alias("trusted"),
        )
        .mapInArrow(_count_ngrams, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    corpus_counts = bucket_counts["corpus"].to_numpy()
    trusted_counts = bucket_counts["trusted"].to_numpy()
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    log_ratios = np.zeros(_NUM_BUCKETS)
    log_ratios[bucket_counts["bucket"].to_numpy()] = np.log(
        (trusted_counts + smoothing) / (expected_counts + smoothing)
    )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `COUNT_SCHEMA` columns, `log_ratio`, `base_failed` and `kept`, computed from each row's `text`.

    `base_failed` flags too few words or too many repeated words. `kept` means both checks passed and
    `log_ratio` meets its threshold. Null text is treated as empty: its counts and ratio are 0 and it is
    too short. There is no maximum length or truncation. Duplicate rows get equal results, empty input
    returns no rows, and existing columns with the output names are overwritten. Does not shuffle.
    """
    return with_struct_fields(docs, _quality_verdict(log_ratios, limits))


def filter_by_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, with their columns unchanged."""
    return docs.filter(_quality_verdict(log_ratios, limits)["kept"])


def _bounded_sample(ids: DataFrame, size: int) -> DataFrame:
    """Return the `size` ids with the smallest hashes. A prefilter sends only about twice that many to the final task."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(2**53)
    return (
        ids.filter(hash_fraction * ids.count() < 2 * size + 100)
        .orderBy(hash_fraction, "doc_id")
        .limit(size)
    )


def _quality_verdict(log_ratios: np.ndarray, limits: QualityThresholds) -> Column:
    return map_texts(
        "text", partial(_evaluate_batch, log_ratios, limits), _RESULT_SCHEMA
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    data, offsets = flatten(texts)
    tokens = split_runs(data, offsets, _TOKEN_KINDS[data])
    unigram_hashes = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        [unigram_hashes, hash_windows(unigram_hashes, 2)[bigram_starts]]
    )
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64), np.concatenate(
        [tokens.owner, tokens.owner[bigram_starts]]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus_counts, trusted_counts = np.zeros((2, _NUM_BUCKETS), np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            buckets, text_idx = _hash_ngrams(batch["text"][chunk])
            is_trusted = batch["trusted"][chunk].to_numpy(zero_copy_only=False)
            corpus_counts += np.bincount(buckets, minlength=_NUM_BUCKETS)
            trusted_counts += np.bincount(
                buckets[is_trusted[text_idx]], minlength=_NUM_BUCKETS
            )
    used_buckets = np.flatnonzero(corpus_counts)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "corpus": corpus_counts[used_buckets],
            "trusted": trusted_counts[used_buckets],
        }
    )


def _evaluate_batch(
    log_ratios: np.ndarray, limits: QualityThresholds, texts: pa.Array
) -> dict:
    counts = count_texts(texts)
    n_words = counts["n_words"]
    n_repeated = counts["n_repeat_words"]
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeat_percent * n_words
    )
    buckets, text_idx = _hash_ngrams(texts)
    ngram_counts = np.bincount(text_idx, minlength=len(texts))
    log_ratio = np.bincount(text_idx, log_ratios[buckets], len(texts)) / np.maximum(
        ngram_counts, 1
    )
    passes_rules = ~base_failed & (log_ratio >= limits.min_log_ratio)
    return {
        **counts,
        "log_ratio": log_ratio,
        "base_failed": base_failed,
        "kept": passes_rules,
    }
