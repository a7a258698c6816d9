"""Character-level variable-order Markov models for short strings, trained with Spark.

Strings are treated as UTF-8 bytes followed by an end-of-string symbol. Each n-gram is packed
into one integer, using nine bits per symbol with the predicted symbol in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.llm.arrays import flatten, parent_indices, concat_ranges
from bursar.llm.batches import iter_chunk_slices, map_texts, text_or_empty
from bursar.sources.scratch import Scratch

MAX_ORDER = 6

_SYMBOL_BITS = 9
# Byte symbols start at 1 so that packed n-grams of different lengths never collide.
_END, _BEFORE_START = 257, 258
_PREDICTED_SYMBOLS = 257
# Models with up to this many n-grams are collected and shipped in the task closure.
# Larger models use a join, which gives the same results.
_COLLECTED_GRAMS = 1_200_000
_BLOCK_SYMBOLS = 2**18


@dataclass(frozen=True)
class MarkovModel:
    """An interpolated model: P(symbol | context) = own[n-gram] + backoff[context] * P(symbol | shorter context)."""

    order: int
    grams: np.ndarray
    own: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return each string's mean log-likelihood per symbol, including the end-of-string symbol."""
        probability = 1 / _PREDICTED_SYMBOLS
        for ngrams in _iter_packed_ngrams(texts, self.order):
            backoff = _look_up(self.contexts, self.backoff, ngrams >> _SYMBOL_BITS, 1.0)
            probability = (
                _look_up(self.grams, self.own, ngrams, 0.0) + backoff * probability
            )
        lengths = np.diff(flatten(texts)[1]) + 1
        return np.bincount(parent_indices(lengths), np.log(probability)) / lengths


@dataclass(frozen=True)
class MarkovModels:
    """One model per label, stored in a single `table` of `size` n-grams with columns `label`, `gram` and `own`."""

    order: int
    table: DataFrame
    size: int
    labels: frozenset[bool]

    def __getitem__(self, label: bool) -> MarkovModel:
        """Collect the model for `label` to the driver."""
        entries = (
            self.table.filter(F.col("label") == label)
            .select("gram", "own")
            .toArrow()
            .sort_by("gram")
        )
        return _build_model(
            self.order, *(column.to_numpy() for column in entries.columns)
        )

    def with_log_ratio(
        self, rows: DataFrame, text: Column | str, name: str
    ) -> DataFrame:
        """Add column `name`: the text's mean log-likelihood under the true label minus that under the false label."""
        if self.size <= _COLLECTED_GRAMS:
            ratios = map_texts(
                text,
                partial(_compute_log_ratios, self[False], self[True]),
                pa.schema({"ratio": pa.float64()}),
            )
            return rows.withColumn(name, ratios["ratio"])
        ratios = self._joined_ratios(
            rows.select(text_or_empty(text).alias("text")).distinct()
        )
        scores = ratios.select(F.struct("text", "ratio").alias(f"{name}_of_text"))
        score_col = scores[0]
        joined = rows.join(scores, text_or_empty(text) == score_col["text"], "left")
        return joined.withColumn(name, score_col["ratio"]).drop(score_col)

    def _joined_ratios(self, texts: DataFrame) -> DataFrame:
        """Compute the `ratio` of each `text` with a join. Each block of texts fetches the entries it needs once."""
        order = self.order

        def extract_block_keys(block: pa.Table) -> pa.Table:
            keys = _extract_lookup_keys(block["text"].combine_chunks(), order)
            return pa.table(
                {"block": np.full(len(keys), block["block"][0].as_py()), "key": keys}
            )

        scratch = Scratch(texts.sparkSession)
        texts, n_symbols = scratch.save_measured(
            "texts", texts, F.sum(F.octet_length("text") + 1)
        )
        n_blocks = (n_symbols or 0) // _BLOCK_SYMBOLS + 1
        texts = texts.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(n_blocks)))
        lookup_keys = texts.groupBy("block").applyInArrow(
            extract_block_keys, "block long, key long"
        )
        contexts = self.table.groupBy(
            "label", F.bitwise_not(F.shiftright("gram", _SYMBOL_BITS))
        )
        entries = self.table.union(contexts.agg(1 - F.sum("own"))).toDF(
            "label", "key", "value"
        )
        entries_by_block = lookup_keys.join(entries.hint("merge"), "key").groupBy(
            "block"
        )
        ratios = texts.groupBy("block").cogroup(entries_by_block)
        ratios = ratios.applyInArrow(
            partial(_score_block, order), "text string, ratio double"
        )
        saved_ratios = scratch.save("ratios", ratios)
        scratch.discard("texts")
        return saved_ratios.hint("merge")


def fit_markov_models(
    examples: DataFrame, order: int, min_share: float = 0
) -> MarkovModels:
    """Fit a model of `text` for each observed value of the boolean `label`, with Witten-Bell smoothing.

    All strings are counted and no n-grams are pruned by default, so the model uses the longest context
    the data supports, up to `order`. If `min_share` is set, n-grams whose count is below that fraction
    of their class's symbols are pruned, and their probability mass backs off to the shorter context.
    """
    if not 0 <= order <= MAX_ORDER or min_share < 0:
        raise ValueError(
            f"order must be from 0 to {MAX_ORDER}, and min_share at least 0"
        )
    examples = examples.select("label", text_or_empty("text").alias("text"))
    # Window partitions stay small: a context has at most one row per possible next symbol.
    context_window = Window.partitionBy("label", F.shiftright("gram", _SYMBOL_BITS))
    ngrams = (
        examples.mapInArrow(
            partial(_count_ngrams, order), "label boolean, gram long, count long"
        )
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "own", F.col("count") / F.sum(F.col("count") + 1).over(context_window)
        )
    )
    if min_share:
        symbol_counts = examples.groupBy("label").agg(
            F.sum(F.octet_length("text") + 1).alias("symbols")
        )
        ngrams = ngrams.join(F.broadcast(symbol_counts), "label").filter(
            F.col("count") >= min_share * F.col("symbols")
        )
    table, (size, n_true) = Scratch(examples.sparkSession).save_measured(
        "grams",
        ngrams.select("label", "gram", "own"),
        F.array(F.count("*"), F.count_if("label")),
    )
    labels = frozenset(
        label for label, count in ((False, size - n_true), (True, n_true)) if count
    )
    return MarkovModels(order, table, size, labels)


def _compute_log_ratios(
    false: MarkovModel, true: MarkovModel, texts: pa.Array
) -> dict[str, np.ndarray]:
    return {"ratio": true.mean_log_likelihood(texts) - false.mean_log_likelihood(texts)}


def _extract_lookup_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return keys for the distinct n-grams and contexts. Context keys are bitwise complements, so they are negative."""
    ngrams = np.concatenate(
        [np.unique(packed) for packed in _iter_packed_ngrams(texts, order)]
    )
    return np.concatenate([ngrams, ~np.unique(ngrams >> _SYMBOL_BITS)])


def _score_block(order: int, block: pa.Table, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("key")
    labels, keys, values = (
        entries[name].to_numpy() for name in ("label", "key", "value")
    )
    models = []
    for label in (False, True):
        is_ngram = (labels == label) & (keys >= 0)
        is_context = (labels == label) & (keys < 0)
        models.append(
            MarkovModel(
                order,
                keys[is_ngram],
                values[is_ngram],
                ~keys[is_context][::-1],
                values[is_context][::-1],
            )
        )
    return pa.table(
        {
            "text": block["text"],
            **_compute_log_ratios(*models, block["text"].combine_chunks()),
        }
    )


def _build_model(
    order: int, ngrams: np.ndarray, discounted_probs: np.ndarray
) -> MarkovModel:
    contexts, context_indices = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    return MarkovModel(
        order,
        ngrams,
        discounted_probs,
        contexts,
        1 - np.bincount(context_indices, discounted_probs),
    )


def _iter_packed_ngrams(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the packed n-grams ending at each symbol, for each context length from 0 to `order`."""
    data, bounds = flatten(texts)
    symbols = np.insert(data.astype(np.int64) + 1, bounds[1:], _END)
    positions = concat_ranges(0, np.diff(bounds) + 1)
    ngrams = np.zeros_like(symbols)
    for lag in range(order + 1):
        lagged_symbols = np.where(
            positions >= lag, np.roll(symbols, lag), _BEFORE_START
        )
        ngrams = ngrams | lagged_symbols << (_SYMBOL_BITS * lag)
        yield ngrams


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (False, True):
            texts = batch["text"].filter(
                batch["label"].to_numpy(zero_copy_only=False) == label
            )
            for chunk in iter_chunk_slices(texts):
                for packed in _iter_packed_ngrams(texts[chunk], order):
                    ngrams, counts = np.unique(packed, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": np.full(len(ngrams), label),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
