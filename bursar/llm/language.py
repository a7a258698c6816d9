"""Language identification with span-level labels for mixed-language text.

A word's script restricts its candidate languages to those written in that script. Each candidate
scores the word using hashed character n-grams, and Viterbi decoding then assigns a language to
each word, with a penalty for every switch. The text's language is the one covering the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.llm.arrays import lengths_to_offsets, flatten, concat_ranges
from bursar.llm.batches import (
    CHUNK_BYTES,
    iter_chunk_slices,
    map_texts,
    text_or_empty,
    with_struct_fields,
)
from bursar.llm.scripts import SCRIPT_COUNT, split_words_by_script
from bursar.llm.viterbi import decode_spans
from bursar.llm.words import Words, hash_windows

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SWITCH_PENALTY = 12.0

_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# Fraction of a language's probability mass spread uniformly over all n-grams, including unseen ones.
_SMOOTHING = 0.01
# A language is a candidate for any script that accounts for at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.01
# Cap the penalty one word can give a candidate, since names and loanwords appear in any language.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e6

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_RESULT_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language parameters, ordered by descending training data size. Uses 512 KB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray  # shape: (n-gram buckets, languages)
    candidates: np.ndarray  # shape: (scripts, languages)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on each row's full `text` and `lang`. Rows with a null `lang` or no letters contribute nothing.

    Counts are pre-aggregated in each task, so shuffle size does not depend on how common a language is.
    Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    examples = docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty("text").alias("text")
    )
    names = sorted(
        row.lang
        for row in examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    partial_counts = examples.mapInArrow(
        partial(_count_features, names), "language long, feature long, count long"
    )
    totals = (
        partial_counts.groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((_NUM_BUCKETS + SCRIPT_COUNT, len(names)))
    counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()

    letter_totals = counts[_NUM_BUCKETS:].sum(axis=0)
    language_ids = [
        language
        for language in np.argsort(-letter_totals, kind="stable")
        if letter_totals[language]
    ]
    ngram_counts = counts[:_NUM_BUCKETS, language_ids]
    letter_counts = counts[_NUM_BUCKETS:, language_ids]
    return LanguageModel(
        tuple(names[language] for language in language_ids),
        np.log(
            (1 - _SMOOTHING) * ngram_counts / ngram_counts.sum(axis=0)
            + _SMOOTHING / _NUM_BUCKETS
        ).astype(np.float32, order="C"),
        letter_counts >= _MIN_SCRIPT_SHARE * letter_totals[language_ids],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed from each row's `text` alone without a shuffle.

    `spans` lists the single-language spans as [`start`, `end`) code point offsets. `score` is the
    fraction of letters in `lang_pred` spans, multiplied by that language's probability over those spans.

    Null texts and texts with no letters get `und`, a score of 0 and no spans, as do all texts if the
    model has no languages. Letters in a script that no language uses lower the score. Ties go to the
    language with the most training data. Texts are never truncated, duplicate rows get identical
    results, and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(docs, _language_prediction("text", model, switch_penalty))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, without adding columns."""
    return docs.filter(
        _language_prediction("text", model, SWITCH_PENALTY)["score"] >= min_score
    )


def _language_prediction(
    text_col: str, model: LanguageModel, switch_penalty: float
) -> Column:
    if not model.languages:
        return map_texts(text_col, _undetermined_result, _RESULT_SCHEMA)
    # The score matrix is words x languages, so use smaller chunks for more languages to bound memory.
    chunk_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 8)
    return map_texts(
        text_col,
        partial(_identify_batch, model, switch_penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )


def _count_features(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: n-gram buckets first, then letters per script."""
    counts = np.zeros((len(names), _NUM_BUCKETS + SCRIPT_COUNT))
    for batch in batches:
        for name in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], name))
            lang_counts = counts[names.index(name)]
            for chunk in iter_chunk_slices(texts):
                words, scripts, _ = split_words_by_script(texts[chunk])
                lengths = _vocabulary_lengths(words)
                word_freqs = np.bincount(words.ids)
                for buckets, ngrams_per_word in _hash_char_ngrams(words):
                    lang_counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, np.repeat(word_freqs, ngrams_per_word), _NUM_BUCKETS
                    )
                lang_counts[_NUM_BUCKETS:] += np.bincount(
                    scripts, lengths[words.ids], SCRIPT_COUNT
                )
    language, feature = np.nonzero(counts)
    yield pa.record_batch(
        {
            "language": language,
            "feature": feature,
            "count": counts[counts > 0].astype(np.int64),
        }
    )


def _vocabulary_lengths(words: Words) -> np.ndarray:
    return pc.binary_length(words.vocabulary).to_numpy() // 4


def _hash_char_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash buckets of the vocabulary's n-grams and the n-gram count per word.

    Each word is padded on both sides, so prefixes and suffixes form distinct n-grams.
    """
    lengths = _vocabulary_lengths(words)
    offsets = lengths_to_offsets(lengths + 2)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = flatten(words.vocabulary)[
        0
    ].view(np.uint32)
    for size in _NGRAM_SIZES:
        ngrams_per_word = lengths + 3 - size
        hashes = hash_windows(padded, size)[
            concat_ranges(offsets[:-1], ngrams_per_word)
        ]
        yield (hashes >> (64 - _BUCKET_BITS)).view(np.int64), ngrams_per_word


def _score_words(model: LanguageModel, words: Words, scripts: np.ndarray) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its best candidate (all 0 with no candidates)."""
    scores = np.zeros((len(words.vocabulary), len(model.languages)))
    for buckets, ngrams_per_word in _hash_char_ngrams(words):
        nonempty = np.flatnonzero(ngrams_per_word)
        ngram_scores = model.log_probabilities.take(buckets, axis=0)
        scores[nonempty] += np.add.reduceat(
            ngram_scores, lengths_to_offsets(ngrams_per_word)[nonempty]
        ) / len(_NGRAM_SIZES)
    vocab_scripts = np.zeros(len(scores), np.int64)
    vocab_scripts[words.ids] = scripts
    candidates = model.candidates[vocab_scripts]
    max_scores = scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    fallback = np.where(candidates.any(axis=1, keepdims=True), _EXCLUDED_SCORE, 0)
    return np.where(
        candidates, np.maximum(scores - max_scores, -_MAX_WORD_EVIDENCE), fallback
    ).take(words.ids, axis=0)


def _identify_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> dict:
    words, scripts, text_bounds = split_words_by_script(texts)
    scores = _score_words(model, words, scripts)
    first_words, span_languages = decode_spans(scores, words.bounds, switch_penalty)
    words_per_span = np.diff(first_words, append=len(scores))
    word_languages = np.repeat(span_languages, words_per_span)

    lengths = _vocabulary_lengths(words)[words.ids]
    letter_counts = np.zeros((len(texts), len(model.languages)), np.int64)
    np.add.at(
        letter_counts,
        (words.owner, word_languages),
        lengths * model.candidates.any(axis=1)[scripts],
    )
    dominant_lang = letter_counts.argmax(axis=1)
    dominant_share = letter_counts.max(axis=1) / np.maximum(
        np.bincount(words.owner, lengths, len(texts)), 1
    )

    is_dominant = word_languages == dominant_lang[words.owner]
    logits = np.stack(
        [
            np.bincount(words.owner, column * is_dominant, len(texts))
            for column in scores.T
        ],
        axis=1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)

    names = pa.array([*model.languages, UNDETERMINED])
    last_words = first_words + words_per_span - 1
    text_starts = text_bounds[words.owner[first_words]]
    spans = [
        words.starts[first_words] - text_starts,
        words.starts[last_words] + lengths[last_words] - text_starts,
        names.take(span_languages),
    ]
    return {
        "lang_pred": names.take(
            np.where(words.counts > 0, dominant_lang, len(model.languages))
        ),
        "score": dominant_share * probability,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(first_words, words.bounds),
            pa.StructArray.from_arrays(spans, fields=list(_SPAN_TYPE)),
        ),
    }


def _undetermined_result(texts: pa.Array) -> dict:
    return {
        "lang_pred": [UNDETERMINED] * len(texts),
        "score": np.zeros(len(texts)),
        "spans": [[]] * len(texts),
    }
