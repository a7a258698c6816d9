"""Claim trends over time: resolution times, the open backlog and cumulative payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.dates import explode_days, month_start, calendar_months_between
from bursar.functions.money import coalesce_total, total
from bursar.functions.nulls import count_or_zero


def claim_resolution_times(claims: DataFrame) -> DataFrame:
    """Summarize days from filing to resolution, by filing month and recorded status.

    Exact percentiles are computed from a frequency table, which stays small because durations are whole days.
    """
    group_keys = ["claim_month", "status"]
    days = F.datediff(F.col("resolution_date").cast("date"), "claim_date")
    return (
        claims.select(
            month_start("claim_date").alias("claim_month"), "status", days.alias("days")
        )
        .filter(F.col("status").isNotNull() & (F.col("days") >= 0))
        .groupBy(*group_keys, "days")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("claim_count"),
            (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("avg_days"),
            F.percentile("days", 0.5, F.col("count")).alias("median_days"),
            F.percentile("days", 0.9, F.col("count")).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def open_claim_backlog(claims: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the count and value of open claims for each day in the range, and how many are over 90 days old.

    A claim changes the backlog at most three times: when it opens, ages past 90 days and closes.
    These deltas are aggregated per day, and their running sum gives the backlog.
    """
    open_date = F.col("claim_date")
    aged_date = F.date_add(open_date, 91)
    close_date = F.least(
        F.col("resolution_date").cast("date"), F.date_add(F.lit(last_day), 1)
    )

    def build_delta(day: Column, open_delta: int, aged_delta: Column | int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("open"),
            F.lit(aged_delta).alias("old"),
        )

    aged_flag = (aged_date < close_date).cast("int")
    deltas = (
        claims.filter(open_date < close_date)
        .select(
            "claim_amount",
            F.inline(
                F.array(
                    build_delta(open_date, 1, 0),
                    build_delta(aged_date, 0, aged_flag),
                    build_delta(close_date, -1, -aged_flag),
                )
            ),
        )
        .filter(F.col("day") <= last_day)
    )
    date_spine = claims.sparkSession.range(1).select(
        explode_days(first_day, last_day).alias("day"),
        F.lit(0).alias("open"),
        F.lit(0).alias("old"),
    )
    running_window = Window.orderBy("backlog_date")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.greatest("day", F.lit(first_day)).alias("backlog_date"))
        .agg(
            F.sum("open").alias("open"),
            F.sum(F.col("open") * F.col("claim_amount")).alias("amount"),
            F.sum("old").alias("old"),
        )
        .select(
            "backlog_date",
            F.sum("open").over(running_window).alias("open_claims"),
            coalesce_total(F.sum("amount").over(running_window)).alias("open_amount"),
            F.sum("old").over(running_window).alias("over_90_days"),
        )
    )


def claim_payment_triangle(
    claims: DataFrame, payments: DataFrame, last_day: date
) -> DataFrame:
    """Aggregate payments through `last_day` by claim filing month and lag in months, with cumulative totals."""
    cell_keys = ["claim_month", "lag_months"]
    filed = claims.filter(F.col("claim_date") <= last_day).withColumn(
        "claim_month", month_start("claim_date")
    )
    payment_date = F.col("payment_date").cast("date")
    lag = F.greatest(
        calendar_months_between(F.col("claim_month"), F.col("payment_month")), F.lit(0)
    )
    cells = (
        payments.filter(payment_date <= last_day)
        .groupBy("claim_id", month_start(payment_date).alias("payment_month"))
        .agg(F.count("*").alias("payments"), total("amount_payment").alias("amount"))
        .join(filed, "claim_id")
        .groupBy("claim_month", lag.alias("lag_months"))
        .agg(F.sum("payments").alias("payment_count"), total("amount").alias("amount"))
    )
    all_lags = F.explode(
        F.sequence(
            F.lit(0), calendar_months_between(F.col("claim_month"), F.lit(last_day))
        )
    )
    running_window = Window.partitionBy("claim_month").orderBy("lag_months")
    return (
        filed.select("claim_month")
        .distinct()
        .withColumn("lag_months", all_lags)
        .join(cells, cell_keys, "left")
        .select(
            *cell_keys,
            count_or_zero("payment_count"),
            coalesce_total("amount").alias("paid"),
            coalesce_total(F.sum("amount").over(running_window)).alias(
                "cumulative_paid"
            ),
        )
    )
