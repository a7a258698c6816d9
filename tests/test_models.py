"""Tests for model holdout accuracy, label leakage and handling of messy data."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bursar.functions.dates import EXTRACT_DATE
from bursar.models.claims import claim_fraud_scores
from bursar.models.customers import (
    customer_activity_segments,
    customer_score_predictions,
)
from bursar.models.forecast import withdrawal_volume_forecast
from bursar.models.outliers import transaction_outlier_scores
from bursar.models.transactions import suspicious_transaction_scores
from bursar.operators.investigation import with_flagged
from bursar.plans import scoring
from bursar.sources.extracts import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    table,
)

NEW_YEAR = date(2024, 1, 1)
JUNE = date(2024, 6, 1), date(2024, 6, 30)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_same_scores(left_df, right_df, *columns):
    assert dict(collect_sorted_rows(left_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(right_df, *columns)), abs=1e-5
    )


def test_transaction_model_meets_holdout_auc_threshold(spark):
    scored = scoring.suspicious_transaction_model(spark, sample_dir("sf0.1")).toPandas()
    assert area_under_roc(scored.flagged, scored.score) >= 0.72


def test_transaction_model_scores_messy_data_without_label_leakage(spark, messy_dir):
    tx, customers = read_tables(spark, messy_dir, "bank_transactions", "bank_customers")
    flags = read_table(spark, messy_dir, "suspicious_transactions")
    scored = suspicious_transaction_scores(tx, customers, flags, NEW_YEAR)
    assert_matches_sql(
        scored.where(F.col("score").between(0, 1)).drop("score"),
        messy_dir,
        """SELECT transaction_id, count(suspicious_id) > 0 AS flagged
           FROM bank_transactions LEFT JOIN suspicious_transactions USING (transaction_id)
           WHERE transaction_date >= '2024-01-01' GROUP BY ALL""",
    )
    train_flags = flags.join(
        tx.where(F.col("transaction_date") < NEW_YEAR), "transaction_id", "left_semi"
    )
    scored_without_test_labels = suspicious_transaction_scores(
        tx, customers, train_flags, NEW_YEAR
    )
    assert_same_scores(scored, scored_without_test_labels, "transaction_id", "score")


def test_claims_with_null_dates_do_not_affect_scores(spark):
    claims, policies, cases = read_tables(
        spark, sample_dir("sf0.01"), "claims", "policies", "fraud_cases"
    )
    dated_claims = claims.dropna(subset="claim_date")
    assert dated_claims.count() < claims.count()
    scores = [
        claim_fraud_scores(df, policies, cases, date(2023, 7, 1))
        for df in (claims, dated_claims)
    ]
    assert_same_scores(*scores, "claim_id", "score")


def test_claim_model_meets_holdout_auc_threshold(spark):
    scored = (
        scoring.claim_fraud_model(spark, sample_dir("sf0.1"))
        .where("resolved")
        .toPandas()
    )
    assert area_under_roc(scored.has_case, scored.score) >= 0.72


def test_claim_model_scores_messy_data_without_label_leakage(spark, messy_dir):
    claims, policies, cases = read_tables(
        spark, messy_dir, "claims", "policies", "fraud_cases"
    )
    scored = claim_fraud_scores(claims, policies, cases, NEW_YEAR)
    assert_matches_sql(
        scored.where(F.col("score").between(0, 1)).drop("score"),
        messy_dir,
        """SELECT claim_id, resolution_date IS NOT NULL AS resolved, count(fraud_type) > 0 AS has_case
           FROM claims LEFT JOIN fraud_cases USING (claim_id) WHERE claim_date >= '2024-01-01' GROUP BY ALL""",
    )
    is_before_cutoff = F.col("claim_date") < NEW_YEAR
    masked_claims = claims.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name))
            for name in ("status", "resolution_date")
        }
    )
    train_cases = cases.join(claims.where(is_before_cutoff), "claim_id", "left_semi")
    assert_same_scores(
        scored,
        claim_fraud_scores(masked_claims, policies, train_cases, NEW_YEAR),
        "claim_id",
        "score",
    )


def test_score_model_beats_training_mean_baseline(spark):
    predictions = (
        scoring.customer_score_model(spark, sample_dir("sf0.1"))
        .toPandas()
        .astype({"actual_score": float})
    )
    test_df = predictions[predictions.data_split == "test"]
    train_mean = predictions[predictions.data_split == "train"].actual_score.mean()
    rmse = math.sqrt(((test_df.predicted_score - test_df.actual_score) ** 2).mean())
    assert rmse <= 0.8 * math.sqrt(((train_mean - test_df.actual_score) ** 2).mean())


def test_score_model_handles_messy_data_without_label_leakage(spark, messy_dir):
    customers, tx, evaluations = read_tables(
        spark, messy_dir, "bank_customers", "bank_transactions", "evaluates"
    )
    predictions = customer_score_predictions(customers, tx, evaluations, NEW_YEAR)
    assert_matches_sql(
        predictions.where(F.col("predicted_score").between(0, 100)).drop(
            "predicted_score"
        ),
        messy_dir,
        """SELECT customer_id,
                  if(score IS NULL, 'unrated', if(evaluation_date < '2024-01-01', 'train', 'test')) AS data_split,
                  score AS actual_score
           FROM bank_customers
           LEFT JOIN (FROM evaluates WHERE score BETWEEN 0 AND 100 AND evaluation_date NOT NULL) USING (customer_id)
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY evaluation_date DESC, evaluator_id DESC) = 1""",
    )
    perturbed_score = F.when(
        F.col("evaluation_date") >= NEW_YEAR, 100 - F.col("score")
    ).otherwise(F.col("score"))
    perturbed_predictions = customer_score_predictions(
        customers, tx, evaluations.withColumn("score", perturbed_score), NEW_YEAR
    )
    assert_same_scores(
        predictions, perturbed_predictions, "customer_id", "predicted_score"
    )


def test_model_trained_on_single_class_predicts_that_class(spark):
    tx = table(
        spark,
        "bank_transactions",
        [(1, 1, "Deposit", "5", "2023-01-01"), (2, None, None, None, "2024-02-01")],
    )
    customers = table(spark, "bank_customers", [])
    flags = table(spark, "suspicious_transactions", [])
    assert collect_sorted_rows(
        suspicious_transaction_scores(tx, customers, flags, NEW_YEAR)
    ) == [(2, False, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    result = scoring.customer_activity_segments(spark, sample_dir(scale))
    assert_matches_sql(
        result.drop("segment"),
        sample_dir(scale),
        """SELECT customer_id, ln(1 + count(*)) AS log_count,
                  ln(1 + sum(if(amount > 0 AND transaction_type = 'Deposit', amount, 0))) AS log_deposits,
                  ln(1 + sum(if(amount > 0 AND transaction_type = 'Withdrawal', amount, 0))) AS log_withdrawals
           FROM bank_transactions WHERE customer_id NOT NULL AND transaction_date >= '2023-07-01' GROUP BY ALL""",
    )
    assert_converged(result.toPandas())


@pytest.mark.parametrize("highest", [1400, 1550])
def test_segmentation_converges_on_low_variance_data(spark, highest):
    rng = random.Random(7)
    rows = [
        (key, key, "Deposit", f"{rng.uniform(1000, highest):.2f}", "2024-01-01")
        for key in range(2000)
    ]
    assert_converged(
        customer_activity_segments(
            table(spark, "bank_transactions", rows), EXTRACT_DATE
        ).toPandas()
    )


def assert_converged(segmented: pd.DataFrame):
    points = segmented.filter(like="log_").to_numpy()
    assignments = segmented.segment.to_numpy()
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert ((points - centroids[assignments]) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [2, 5, 6])
def test_segment_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    rows = [
        (key, key, "Deposit", 10 ** min(key, distinct_points - 1), "2024-01-01")
        for key in range(30)
    ]
    segmented = customer_activity_segments(
        table(spark, "bank_transactions", rows), EXTRACT_DATE
    )
    pairs = set(collect_sorted_rows(segmented, "log_deposits", "segment"))
    assert len(pairs) == distinct_points
    assert {segment for _, segment in pairs} == set(range(min(5, distinct_points)))


def test_forecast_beats_previous_month_average_baseline(spark):
    forecast = scoring.withdrawal_volume_forecast(spark, sample_dir("sf0.1")).toPandas()
    _, may_daily_averages = run_sql(
        sample_dir("sf0.1"),
        """SELECT location, count(*) / 31 FROM bank_transactions
           WHERE transaction_type = 'Withdrawal' AND transaction_date BETWEEN '2024-05-01' AND '2024-05-31'
           GROUP BY location""",
    )
    baseline = forecast.location.map(dict(may_daily_averages)).fillna(0)
    total_abs_error = (forecast.forecast_count - forecast.actual_count).abs().sum()
    assert total_abs_error <= 0.7 * (baseline - forecast.actual_count).abs().sum()


def test_forecast_trains_on_full_history(spark):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(60)]
    tx = table(
        spark,
        "bank_transactions",
        [(key, 1, "Withdrawal", 5, day, "ES") for key, day in enumerate(days)],
    )
    assert all(
        count > 0
        for (count,) in collect_sorted_rows(
            withdrawal_volume_forecast(tx, *JUNE), "forecast_count"
        )
    )


def test_forecast_handles_messy_data_without_lookahead(spark, messy_dir):
    tx = read_table(spark, messy_dir, "bank_transactions")
    forecast = withdrawal_volume_forecast(tx, *JUNE)
    assert_matches_sql(
        forecast.where(F.col("forecast_count").between(0, 1e9)).drop("forecast_count"),
        messy_dir,
        """WITH cash AS (FROM bank_transactions WHERE transaction_type = 'Withdrawal' AND location NOT NULL)
           SELECT location, forecast_date, count(*) FILTER (transaction_date = forecast_date) AS actual_count
           FROM (SELECT *, DATE '2024-06-01' + unnest(range(30))::INT AS forecast_date FROM cash)
           GROUP BY ALL HAVING min(transaction_date) < '2024-06-01'""",
    )
    history_only_forecast = withdrawal_volume_forecast(
        tx.where(F.col("transaction_date") < JUNE[0]), *JUNE
    )
    assert collect_sorted_rows(forecast.drop("actual_count")) == collect_sorted_rows(
        history_only_forecast.drop("actual_count")
    )


def test_outlier_scores_detect_per_customer_anomalies(spark):
    mondays = [date(2023, 1, 2) + timedelta(weeks=week) for week in range(60)]
    low_value_rows = [
        (week, 1, "Withdrawal", 40 + week % 20, day, "ES")
        for week, day in enumerate(mondays)
    ]
    high_value_rows = [
        (100 + week, 2, "Withdrawal", 9000 + week, day, "JP")
        for week, day in enumerate(mondays)
    ]
    anomalous_rows = [
        (201, 1, "Withdrawal", 9000, "2023-03-07", "ES"),
        (202, 1, "Withdrawal", 50, "2023-03-08", "JP"),
        (203, 1, "Withdrawal", 50, "2023-03-12", "ES"),
    ]
    tx = table(
        spark, "bank_transactions", low_value_rows + high_value_rows + anomalous_rows
    )
    scored = transaction_outlier_scores(
        tx, table(spark, "bank_customers", [(1, "A", "", "ES"), (2, "B", "", "ES")])
    )
    outliers = scored.where(F.col("outlier_score") > 1)
    assert collect_sorted_rows(outliers, "transaction_id", "main_reason") == [
        (201, "amount"),
        (202, "place"),
        (203, "timing"),
    ]


def test_outlier_scores_are_finite_on_messy_data(spark, messy_dir, as_if_huge):
    scored = scoring.transaction_outlier_scores(spark, messy_dir).where(
        F.col("outlier_score").between(0, 1000)
    )
    assert_matches_sql(
        scored.select("transaction_id"),
        messy_dir,
        "SELECT transaction_id FROM bank_transactions",
    )


def test_unsupervised_outlier_scores_meet_auc_threshold(spark):
    scored = scoring.transaction_outlier_scores(spark, sample_dir("sf0.01"))
    labelled = with_flagged(
        scored, read_table(spark, sample_dir("sf0.01"), "suspicious_transactions")
    ).toPandas()
    assert area_under_roc(labelled.flagged, labelled.outlier_score) >= 0.6
