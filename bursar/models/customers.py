"""Customer models: evaluation score prediction and activity segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    ACTIVITY_MONTHS,
    LARGE_AMOUNT_THRESHOLD,
    is_near_limit,
    is_self_transfer,
)
from bursar.functions.dates import filter_to_lookback
from bursar.functions.money import (
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
    amount_for_type,
    is_transaction_type,
    log_magnitude,
    signed_amount,
    sum_or_zero,
)
from bursar.models.linear import (
    as_features,
    assemble_features,
    clip,
    fit_ridge_regression,
)
from bursar.operators.flows import filter_non_null_customer
from bursar.operators.investigation import get_latest_scores
from bursar.sources.scratch import materialize

_LOWEST_SCORE, _HIGHEST_SCORE = 0.0, 100.0
# Smoothing prior for each customer: a typical log amount and its pseudo-count.
_TYPICAL_SIZE, _PRIOR_TRANSACTIONS = 6, 2

_SEGMENT_FEATURES = ("log_count", "log_deposits", "log_withdrawals")
_KMEANS_RESTARTS = 2
_MAX_KMEANS_ITERATIONS = 200
# K-means has converged when a centroid update reassigns at most this fraction of customers.
_CONVERGENCE_TOLERANCE = 0.002


def customer_score_predictions(
    customers: DataFrame, tx: DataFrame, evaluations: DataFrame, split_date: date
) -> DataFrame:
    """Predict every customer's score, training on those whose latest valid evaluation is before `split_date`."""
    centered_log_mean = F.col("sizes") / (F.col("sized") + _PRIOR_TRANSACTIONS)
    features = {
        "vip": F.col("is_vip"),
        "inactive": F.col("rows").isNull(),
        "activity": clip(F.log1p("rows"), 0, 7),
        "typical_size": clip(centered_log_mean, -3, 3),
        "very_large_size": clip(centered_log_mean - 1, 0, 2),
        "kept_share": F.try_divide(
            F.col("balance").cast("double"), F.col("turnover").cast("double")
        ),
        **{
            f"{name}_share": F.sqrt(F.col(name) / (F.col("rows") + _PRIOR_TRANSACTIONS))
            for name in ("abroad", "near_limit", "large", "transfers", "to_self")
        },
    }
    evaluation_date = F.col("evaluation_date")
    data_split = (
        F.when(evaluation_date < split_date, "train")
        .when(evaluation_date >= split_date, "test")
        .otherwise("unrated")
    )
    latest_scores = get_latest_scores(
        evaluations.filter(F.col("score").between(_LOWEST_SCORE, _HIGHEST_SCORE))
    )
    dataset = materialize(
        _with_transaction_aggregates(customers, tx)
        .join(
            latest_scores.withColumnRenamed("score", "actual_score"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            data_split.alias("data_split"),
            "actual_score",
            *as_features(features),
        )
    )
    default_score = (_LOWEST_SCORE + _HIGHEST_SCORE) / 2
    raw_prediction = fit_ridge_regression(
        dataset.filter(F.col("data_split") == "train"),
        list(features),
        "actual_score",
        default_score,
    )
    prediction = clip(raw_prediction, _LOWEST_SCORE, _HIGHEST_SCORE)
    return dataset.select(
        "customer_id", "data_split", "actual_score", prediction.alias("predicted_score")
    )


def _with_transaction_aggregates(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Aggregate transactions for every customer, pre-aggregating by location to avoid joining the full ledger."""
    centered_log_amount = clip(log_magnitude("amount"), 0, 12) - _TYPICAL_SIZE
    aggregates = {
        "rows": F.count("*"),
        "sized": F.count("amount"),
        "sizes": F.sum(centered_log_amount),
        "balance": F.sum(signed_amount()),
        "turnover": F.sum(F.abs("amount")),
        "near_limit": F.count_if(is_near_limit()),
        "large": F.count_if(F.col("amount") > LARGE_AMOUNT_THRESHOLD),
        "transfers": F.count_if(is_transaction_type(TRANSFER)),
        "to_self": F.count_if(is_self_transfer()),
    }
    by_location = tx.groupBy("customer_id", "location").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    abroad_count = F.sum(F.when(F.col("location") != F.col("country"), F.col("rows")))
    return (
        customers.join(by_location, "customer_id", "left")
        .groupBy("customer_id", "is_vip")
        .agg(
            *[F.sum(name).alias(name) for name in aggregates],
            abroad_count.alias("abroad"),
        )
    )


def customer_activity_segments(
    tx: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Segment last year's active customers by k-means on count, deposits and withdrawals; 0 is the least active."""
    deposit_amount, withdrawal_amount = (
        F.when(F.col("amount") > 0, amount_for_type(tx_type))
        for tx_type in (DEPOSIT, WITHDRAWAL)
    )
    points = materialize(
        filter_non_null_customer(filter_to_lookback(tx, as_of, ACTIVITY_MONTHS))
        .groupBy("customer_id")
        .agg(
            F.log1p(F.count("*")).alias("log_count"),
            log_magnitude(sum_or_zero(deposit_amount)).alias("log_deposits"),
            log_magnitude(sum_or_zero(withdrawal_amount)).alias("log_withdrawals"),
        )
    )
    centroids = sorted(
        _refine_centroids(
            points, _initialize_centroids(points, num_segments), num_segments
        ),
        key=lambda c: (sum(c), c),
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"])


def _initialize_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Run k-means on all points with several seeds and return the centroids of the lowest-cost model."""
    total_stddev = points.agg(F.sqrt(sum(map(F.var_pop, _SEGMENT_FEATURES)))).first()[0]
    if total_stddev is None:
        return []
    vectors = assemble_features(points, _SEGMENT_FEATURES)
    models = (
        KMeans(k=num_segments, tol=total_stddev / 500, seed=seed).fit(vectors)
        for seed in range(_KMEANS_RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Iterate k-means until it converges and, given enough distinct points, no cluster is empty.

    An empty or missing cluster is reinitialized at the point farthest from its assigned centroid.
    """
    previous_centroids = None
    for _ in range(_MAX_KMEANS_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else nearest["segment"] != _nearest_centroid(previous_centroids)["segment"]
        )
        clusters = sorted(
            points.groupBy(nearest["segment"])
            .agg(
                F.count("*").alias("size"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, _SEGMENT_FEATURES)).alias("mean"),
                F.max(
                    F.struct(
                        nearest["distance"], F.array(*_SEGMENT_FEATURES).alias("point")
                    )
                ).alias("farthest"),
                (
                    F.min(F.array(*_SEGMENT_FEATURES))
                    != F.max(F.array(*_SEGMENT_FEATURES))
                ).alias("varied"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        candidates = [cluster.farthest for cluster in clusters if cluster.varied]
        if len(clusters) < num_segments and candidates:
            previous_centroids = None
            centroids = [*means, max(candidates).point]
        elif not candidates:
            return means
        elif sum(cluster.moved for cluster in clusters) <= _CONVERGENCE_TOLERANCE * sum(
            cluster.size for cluster in clusters
        ):
            return previous_centroids
        else:
            previous_centroids, centroids = centroids, means
    return centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's squared `distance` and `segment` index; ties go to the lowest index."""
    distances = [
        sum(
            F.pow(F.col(name) - value, 2)
            for name, value in zip(_SEGMENT_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = F.array(
        *[
            F.struct(distance, F.lit(segment))
            for segment, distance in enumerate(distances)
        ]
    )
    return F.array_min(candidates.cast("array<struct<distance: double, segment: int>>"))
