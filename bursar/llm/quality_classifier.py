"""Quality classifier using regularised quadratic discriminant analysis on transformed text statistics.

Good and poor documents are each modelled by a Gaussian with its own covariance. This suits the problem
because good text is homogeneous while poor text varies widely. The covariances are shrunk as in
Friedman, "Regularized Discriminant Analysis" (1989), which keeps the model stable with few labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ratio features, as (numerator, denominator) pairs of count columns.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_upper_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
# Added to every denominator so that very short texts cannot have extreme ratios by chance.
_RATIO_SMOOTHING = 10
# Keeps the covariance matrix invertible when a feature is constant.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal that stores its inverse Cholesky factor, so a density takes one matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    half_log_determinant: float

    @staticmethod
    def of(mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian, precomputing the Cholesky factorisation of its covariance."""
        factor = np.linalg.cholesky(covariance)
        return Gaussian(
            mean, np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant shared by all Gaussians of this dimension."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return -squared_mahalanobis / 2 - self.half_log_determinant


@dataclass(frozen=True)
class QualityModel:
    """The prior log-odds of a good document, and the class distributions if both classes had examples."""

    prior_log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the good class for each row of features."""
        if self.good is None:
            return np.full(len(features), self.prior_log_odds)
        return (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )


def transformed_statistics() -> list[Column]:
    """Return variance-stabilised features: the log word count and the arcsine square root of each ratio."""
    ratios = [
        F.asin(F.sqrt(F.col(numerator) / (F.col(denominator) + _RATIO_SMOOTHING)))
        for numerator, denominator in _RATIO_FEATURES
    ]
    return [F.log1p("n_words"), *ratios]


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on rows with the `with_text_counts` columns and a `quality` of 0 or 1; ignore other rows.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, and then by `shrinkage`
    towards its own diagonal. All examples are used, in a single aggregation that returns two rows.
    If either class has no examples, the model holds only the prior, which uses add-one smoothing.
    """
    terms = [F.lit(1.0), *transformed_statistics()]
    upper_indices = np.triu_indices(len(terms))
    product_sums = F.array(
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in zip(*upper_indices)]
    )
    labelled = examples.filter(F.col("quality").isin(0, 1))
    features_df = labelled.select(
        "quality", *[term.alias(f"x{i}") for i, term in enumerate(terms)]
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, sums in features_df.groupBy("quality").agg(product_sums).collect():
        moments[quality][upper_indices] = moments[quality].T[upper_indices] = sums

    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(prior_log_odds)
    means = moments[:, 0, 1:] / class_counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / class_counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    blended = (1 - pooling) * covariances + pooling * np.average(
        covariances, axis=0, weights=class_counts
    )
    shrunk = (1 - shrinkage) * blended + (shrinkage * blended + _MIN_VARIANCE) * np.eye(
        len(terms) - 1
    )
    return QualityModel(prior_log_odds, *map(Gaussian.of, means, shrunk))


def score_quality(counts_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `log_odds`, `score` and `predicted` to rows with the `with_text_counts` columns.

    `score` is the probability of the good class, and `predicted` is 1 when the score is at least 0.5.
    Null and empty texts are scored normally from their zero counts, and long texts are not truncated.
    Duplicate rows get equal scores, empty input returns no rows, and existing columns with the
    output names are overwritten. Does not shuffle.
    """
    features = transformed_statistics()
    num_features = len(features)

    def predict_log_odds(batch):
        return pa.array(
            model.log_odds(batch.flatten().to_numpy().reshape(-1, num_features))
        )

    return (
        counts_df.withColumn(
            "log_odds", F.arrow_udf(predict_log_odds, "double")(F.array(*features))
        )
        .withColumn("score", 1 / (1 + F.exp(-F.col("log_odds"))))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
