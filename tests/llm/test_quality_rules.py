"""Tests for quality rules: counts against SQL and Python, log ratios against unhashed n-grams, and held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from bursar.llm import jobs, recipe
from bursar.llm.quality_rules import (
    QualityThresholds,
    fit_log_ratios,
    apply_quality_rules,
    filter_by_quality,
)
from bursar.llm.text_counts import count_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


def test_counts_match_sql_on_sample_documents(spark):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir("sf0.01"))
    assert_matches_corpus_sql(
        verdicts_df.filter("NOT (kept AND base_failed)"),
        sample_dir("sf0.01"),
        "base_quality_counts",
    )


def test_counts_match_sql_on_edge_case_duplicate_and_long_documents(
    spark, tmp_path, dice
):
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, generate_text(dice, 400_000))]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[(7, 1, None), (7, 1, None), (None, None, None)],
    )
    assert_matches_corpus_sql(
        jobs.quality_verdicts(spark, data_dir), data_dir, "base_quality_counts"
    )


@given(st.lists(st.text("ab#é\u00a0 \n\r", max_size=40), min_size=1, max_size=5))
def test_batch_counts_match_per_text_counts(texts):
    counts = count_texts(pa.array(texts))
    for index, text in enumerate(texts):
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": text.count("#"),
            "n_distinct_words": len(set(words)),
            "n_doubled_words": sum(
                first == second for first, second in pairwise(words)
            ),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
        }
        assert {name: counts[name][index] for name in expected} == expected


def test_log_ratio_matches_unhashed_ngram_reference(spark, dice):
    texts = [
        " ".join(
            dice.choices(["a", "b!", "c", "d", "e"], [doc_id + 1, 1, 2, 3, 4], k=80)
        )
        for doc_id in range(12)
    ]
    docs = make_df(spark, "documents", enumerate(texts))
    verdicts_df = apply_quality_rules(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 4"), smoothing=2)
    )

    tokens_by_doc = [re.findall(r"\w+|!", text) for text in texts]
    ngrams_by_doc = [[*tokens, *pairwise(tokens)] for tokens in tokens_by_doc]
    corpus_counts, trusted_counts = (
        Counter(ngram for ngrams in subset for ngram in ngrams)
        for subset in (ngrams_by_doc, ngrams_by_doc[:4])
    )
    scale = trusted_counts.total() / corpus_counts.total()
    log_ratios = [
        [
            math.log((trusted_counts[ngram] + 2) / (corpus_counts[ngram] * scale + 2))
            for ngram in ngrams
        ]
        for ngrams in ngrams_by_doc
    ]
    assert [
        ratio for _, ratio in collect_sorted_rows(verdicts_df, "doc_id", "log_ratio")
    ] == pytest.approx(list(map(np.mean, log_ratios)))


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    docs, labels = (
        recipe.read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs,
        recipe.read_trusted_ids(spark, sample_dir("sf0.01")).filter("doc_id % 2 = 0"),
    )
    held_out = apply_quality_rules(docs.join(labels, "doc_id"), log_ratios).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    outcomes = Counter(collect_sorted_rows(held_out, "quality", "kept"))
    assert (
        outcomes[1, False] == 0
        and outcomes[0, False] >= 9 * outcomes[0, True]
        and outcomes[0, False]
    )


def test_max_trusted_limits_trusted_documents(spark):
    docs = make_df(
        spark, "documents", [(doc_id, f"word{doc_id}") for doc_id in range(200)]
    )
    assert np.count_nonzero(fit_log_ratios(docs, docs, max_trusted=20) > 0) == 20


def test_thresholds_are_inclusive_and_filter_preserves_columns(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            ["again"] * n_repeated
            + [f"w{index}" for index in range(n_words - n_repeated)]
        )

    rows = [
        (1, make_text(50, 0)),
        (1, make_text(50, 0)),
        (2, make_text(49, 0)),
        (3, make_text(60, 30)),
        (4, make_text(60, 31)),
        (5, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "documents", rows), "kept found trusted log_ratio"
    )
    neutral_ratios = fit_log_ratios(docs, docs.limit(0))
    assert collect_sorted_rows(
        filter_by_quality(docs, neutral_ratios, QualityThresholds(min_log_ratio=0))
    ) == collect_sorted_rows(docs.filter("doc_id IN (1, 3)"))
    assert (
        collect_sorted_rows(
            apply_quality_rules(
                docs, neutral_ratios, QualityThresholds(min_log_ratio=0.1)
            ),
            "kept",
        )
        == [(False,)] * 6
    )
