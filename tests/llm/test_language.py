"""Tests for language identification: held-out accuracy, Viterbi decoding, mixed-language spans and edge cases."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from bursar.llm import jobs
from bursar.llm.arrays import lengths_to_offsets
from bursar.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from bursar.llm.recipe import read_table
from bursar.llm.viterbi import decode_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_df,
    is_held_out,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, num_words, lang), None, lang)
        for lang, num_words in zip(SYLLABLES, (3000, 2000, 1000))
    ]
    return fit_language_model(
        make_df(spark, "documents", [*rows, (1, None, None, "empty"), (2, "no label")])
    )


def run_language_identification(spark, model, texts: list) -> list:
    return sorted(
        identify_languages(
            make_df(spark, "documents", enumerate(texts)), model
        ).collect()
    )


def test_predicts_language_of_held_out_documents(spark):
    docs_df = read_table(spark, sample_dir("sf0.01"), "documents")
    rows = (
        jobs.document_languages(spark, sample_dir("sf0.01"))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_excludes_held_out_documents_from_training(spark, tmp_path, dice):
    rows = [
        (
            doc_id,
            generate_text(dice, 40),
            None,
            "secret" if is_held_out(doc_id) else "north",
        )
        for doc_id in range(12)
    ]
    predictions_df = jobs.document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score")
        == [("north", 1.0)] * 12
    )


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_score_matches_brute_force(penalty):
    offsets = lengths_to_offsets(np.array([5, 0, 1, 7, 7, 2]))
    scores = np.random.default_rng(0).integers(-4, 1, (offsets[-1], 3)).astype(float)
    starts, states = decode_spans(scores, offsets, penalty)
    decoded_path = np.repeat(states, np.diff(starts, append=len(scores)))

    def score_path(path, emissions) -> float:
        return emissions[
            np.arange(len(emissions)), list(path)
        ].sum() - penalty * np.count_nonzero(np.diff(path))

    for start, end in pairwise(offsets):
        if end > start:
            best_score = max(
                score_path(path, scores[start:end])
                for path in product(range(3), repeat=end - start)
            )
            assert score_path(decoded_path[start:end], scores[start:end]) == best_score


def test_splits_mixed_text_at_language_boundaries(spark, model, dice):
    parts = [
        (lang, generate_text(dice, num_words, lang))
        for lang, num_words in (("north", 30), ("south", 90), ("east", 20))
    ]
    text = "🙂 " + ". ".join(part for _, part in parts)
    (row,) = run_language_identification(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "south" and row.score == pytest.approx(90 / 140, abs=0.1)


def test_single_foreign_word_creates_span_only_if_script_differs(spark, model, dice):
    texts = [
        f"{generate_text(dice, 20)} {word} {generate_text(dice, 20)}"
        for word in ("quezación", "карони")
    ]
    same_script, other_script = run_language_identification(spark, model, texts)
    assert [span.lang for span in same_script.spans] == ["north"]
    assert [span.lang for span in other_script.spans] == ["north", "east", "north"]


def test_classifies_long_text_without_truncation(spark, model, dice):
    text = f"{generate_text(dice, 20_000)} {generate_text(dice, 30_000, 'south')}"
    (row,) = run_language_identification(spark, model, [text])
    assert row.lang_pred == "south" and row.spans[-1].end == len(text)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("north", "south", "east")
    texts = [*EDGE_CASE_TEXTS, "\u0301", "漢字"]
    rows = run_language_identification(spark, model, texts)
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(
        (row.score, row.spans) == (0, []) for row in rows if row.lang_pred == "und"
    )
    assert (rows[-1].lang_pred, rows[-1].score) == (
        "north",
        0,
    ), "a tie goes to the best known language"


def test_identify_and_filter_handle_duplicates_and_conflicting_columns(
    spark, model, dice
):
    docs_df = with_conflicting_columns(
        make_df(spark, "documents", [(1, generate_text(dice, 30))] * 2 + [(2, "42")]),
        "SCORE spans",
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred"
    ) == [(1, "north"), (1, "north"), (2, "und")]
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, "documents", []))
    assert [
        (row.lang_pred, row.score)
        for row in run_language_identification(spark, empty_model, ["some words"])
    ] == [("und", 0)]
