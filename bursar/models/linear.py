"""Fit linear models and convert them to column expressions.

Only the coefficients are collected to the driver, and scoring is plain arithmetic inside the query.
Features must be bounded, non-null doubles of roughly unit scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 regularization strength as a pseudo-count of rows: it stabilizes small training sets and barely affects large ones.
_PRIOR_ROWS = 10


def as_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast numeric and boolean expressions to named double columns, replacing nulls with 0."""
    return [
        F.coalesce(expr.cast("double"), F.lit(0.0)).alias(name)
        for name, expr in features.items()
    ]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [`low`, `high`] so that outliers cannot dominate a fit. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the `features` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on a boolean label and return the probability column, or 0.5 without training data."""
    training_data = _select_training_data(df, feature_cols, label_col)
    row_count, min_label, max_label = training_data.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(0.5 if min_label is None else min_label)
    estimator = LogisticRegression(regParam=_PRIOR_ROWS / row_count, tol=1e-5)
    return 1 / (
        1
        + F.exp(
            -_linear_predictor(
                estimator.fit(assemble_features(training_data, feature_cols)),
                feature_cols,
            )
        )
    )


def fit_ridge_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, default: float
) -> Column:
    """Fit a ridge regression and return the prediction column, or `default` without training data."""
    training_data = _select_training_data(df, feature_cols, label_col)
    row_count, min_label, max_label = training_data.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(default if min_label is None else min_label)
    estimator = LinearRegression(regParam=_PRIOR_ROWS / row_count, solver="normal")
    return _linear_predictor(
        estimator.fit(assemble_features(training_data, feature_cols)), feature_cols
    )


def _select_training_data(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    return df.select(*feature_cols, F.col(label_col).cast("double").alias("label"))


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    # Round to six decimals to remove floating-point noise from partition order and keep scores reproducible.
    terms = (
        F.col(name) * round(float(weight), 6)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, F.lit(round(model.intercept, 6)))
