"""Forecasts of daily withdrawal counts per country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.dates import explode_days
from bursar.functions.money import WITHDRAWAL, is_transaction_type
from bursar.functions.nulls import count_or_zero
from bursar.sources.scratch import materialize

# All history is used, with exponentially decaying weights. These are the half-lives in days for
# seasonality, location share and the current level.
_PATTERN_HALF_LIFE = 728
_SHARE_HALF_LIFE = 91
_LEVEL_HALF_LIFE = 21

# Pseudo-count of withdrawals that shrinks each seasonal factor towards 1.
_PRIOR_WITHDRAWALS = 50


def withdrawal_volume_forecast(
    tx: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast each location's withdrawals from `first_day` through `last_day`, using only earlier rows.

    The forecast is the product of the bank-wide level, day-of-week and day-of-month seasonal factors,
    and the location's share. Each is fitted on all history, weighted by recency. Seasonal factors are
    pooled across locations, because most have too little data to estimate their own.
    """
    day = F.col("forecast_date")
    daily_counts = materialize(
        tx.filter(
            is_transaction_type(WITHDRAWAL)
            & F.col("location").isNotNull()
            & (F.col("transaction_date") <= last_day)
        )
        .groupBy("location", F.col("transaction_date").alias("forecast_date"))
        .agg(F.count("*").alias("actual_count"))
    )
    history = daily_counts.filter(day < first_day)
    weighted_count = F.sum(
        F.col("actual_count") * _recency_weight(first_day, _SHARE_HALF_LIFE)
    )
    location_shares = (
        history.groupBy("location")
        .agg(weighted_count.alias("lately"))
        .select(
            "location",
            F.try_divide("lately", history.select(weighted_count).scalar()).alias(
                "share"
            ),
        )
    )
    return (
        location_shares.withColumn("forecast_date", explode_days(first_day, last_day))
        .join(_forecast_bank_total(history, first_day, last_day), "forecast_date")
        .join(daily_counts, ["location", "forecast_date"], "left")
        .select(
            "location",
            "forecast_date",
            count_or_zero("actual_count"),
            F.coalesce(
                F.round(F.col("share") * F.col("expected"), 6), F.lit(0.0)
            ).alias("forecast_count"),
        )
    )


def _forecast_bank_total(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast the `expected` withdrawal count across all locations. Operates on one row per calendar day."""
    day = F.col("forecast_date")
    history_start = history.agg(F.min(day).alias("opened"))
    calendar = history_start.select(
        explode_days(F.col("opened"), last_day).alias("forecast_date")
    )
    daily_totals = (
        calendar.join(
            history.groupBy(day).agg(F.sum("actual_count").alias("seen")),
            "forecast_date",
            "left",
        )
        .withColumn("seen", F.when(day < first_day, F.coalesce("seen", F.lit(0))))
        .withColumn("expected", F.avg("seen").over(Window.partitionBy()))
    )
    seasonal_weight = _recency_weight(first_day, _PATTERN_HALF_LIFE)
    level_weight = _recency_weight(first_day, _LEVEL_HALF_LIFE)
    for weight, partition_cols in (
        (seasonal_weight, [F.weekday(day)]),
        (seasonal_weight, [F.dayofmonth(day)]),
        (level_weight, []),
    ):
        daily_totals = daily_totals.withColumn(
            "expected", F.col("expected") * _seasonal_factor(weight, partition_cols)
        )
    return daily_totals.filter(day >= first_day).select(day, "expected")


def _recency_weight(first_day: date, half_life: int) -> Column:
    return F.pow(0.5, F.datediff(F.lit(first_day), "forecast_date") / half_life)


def _seasonal_factor(weight: Column, partition_cols: list[Column]) -> Column:
    """Return the smoothed, weighted ratio of observed to expected counts over each partition's historical days."""
    window = Window.partitionBy(*partition_cols)
    observed = F.sum(F.col("seen") * weight).over(window)
    expected = F.sum(
        F.when(F.col("seen").isNotNull(), F.col("expected") * weight)
    ).over(window)
    return F.coalesce(
        (observed + _PRIOR_WITHDRAWALS) / (expected + _PRIOR_WITHDRAWALS), F.lit(1.0)
    )
