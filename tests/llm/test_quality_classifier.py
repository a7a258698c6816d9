"""Tests for the quality classifier: held-out accuracy, the discriminant against its formula, and edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bursar.llm import jobs
from bursar.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    transformed_statistics,
)
from bursar.llm.recipe import read_table
from bursar.llm.text_counts import with_text_counts
from bursar.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    is_held_out,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_dir


@pytest.fixture(scope="module")
def examples(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    return materialize(with_text_counts(docs.join(labels, "doc_id")))


def test_predicts_held_out_labels(spark, examples):
    scored = jobs.quality_scores(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in scored
    )
    labels_by_id = dict(collect_sorted_rows(examples, "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= (0.9, 0.97)[label] * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, dice):
    docs = [
        (
            doc_id,
            generate_text(dice, 60).upper() if doc_id % 2 else generate_text(dice, 60),
        )
        for doc_id in range(30)
    ]
    scores = []
    for flipped in (False, True):
        labels = [
            (doc_id, (doc_id + (flipped and is_held_out(doc_id))) % 2)
            for doc_id in range(30)
        ]
        data_dir = write_corpus(tmp_path / str(flipped), documents=docs, labels=labels)
        scores.append(
            dict(
                collect_sorted_rows(
                    jobs.quality_scores(spark, data_dir), "doc_id", "log_odds"
                )
            )
        )
    assert scores[0] == pytest.approx(scores[1])


def test_log_odds_match_regularized_gaussian_discriminant(examples):
    scored = score_quality(
        examples, fit_quality_model(examples, pooling=0.3, shrinkage=0.2)
    )
    rows = scored.select(
        F.array(*transformed_statistics()), "quality", "log_odds"
    ).collect()
    features, labels, log_odds = (np.array(column) for column in zip(*rows))
    class_samples = [features[labels == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(features)

    def compute_discriminant(samples: np.ndarray) -> np.ndarray:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(blended_cov) + 1e-6)
        centred = features - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            np.log(len(samples) + 1)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    assert log_odds == pytest.approx(
        compute_discriminant(class_samples[1]) - compute_discriminant(class_samples[0]),
        rel=1e-6,
    )


def test_scores_are_in_range_for_edge_case_and_duplicate_rows(spark, examples):
    docs = with_conflicting_columns(
        make_df(spark, "documents", [*enumerate(EDGE_CASE_TEXTS)] * 2),
        "score N_WORDS x0 quality",
    )
    rows = collect_sorted_rows(
        score_quality(with_text_counts(docs), fit_quality_model(examples)),
        "doc_id",
        "score",
        "predicted",
    )
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score, _ in rows)
    assert rows[0][1:] == rows[2][1:], "a null text is scored as an empty one"


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, None, 7], 0.75), ([0, 1], 0.5)]
)
def test_degenerate_training_data_yields_prior_and_ties_predict_positive(
    spark, labels, score
):
    counts_df = with_text_counts(make_df(spark, "documents", [(1, "the same text")]))
    model = fit_quality_model(
        counts_df.withColumn("quality", F.explode(F.lit(labels).cast("array<int>")))
    )
    assert collect_sorted_rows(
        score_quality(counts_df, model), "score", "predicted"
    ) == [(pytest.approx(score), 1)]
