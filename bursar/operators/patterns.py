"""Multi-day and cross-account patterns that the same-day rules cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    LARGE_AMOUNT_THRESHOLD,
    NEAR_LIMIT_THRESHOLD,
    is_large_flow,
    is_near_limit,
)
from bursar.functions.money import DEPOSIT, TOTAL_TYPE, is_transaction_type, total
from bursar.operators.amounts import filter_cash_movements
from bursar.operators.flows import (
    daily_flows,
    filter_dated_transactions,
    is_large_flow_day,
)
from bursar.operators.networks import filter_dated_positive_transfers
from bursar.scale.hot_keys import HotKeys
from bursar.scale.running import with_running_aggregates


def rolling_large_flows(
    tx: DataFrame, window_days: int = 3, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Find active days where deposits and withdrawals over the trailing `window_days` both exceed `threshold`."""
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        daily_flows(filter_cash_movements(filter_dated_transactions(tx)))
        .select(
            "customer_id",
            F.col("transaction_date").alias("window_end"),
            F.sum("daily_deposits")
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("window_deposits"),
            F.sum("daily_withdrawals")
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("window_withdrawals"),
            is_large_flow_day(threshold).alias("same_day"),
        )
        .filter(
            is_large_flow(
                F.col("window_deposits"), F.col("window_withdrawals"), threshold
            )
        )
    )


def split_deposit_alerts(
    tx: DataFrame,
    min_amount: int = NEAR_LIMIT_THRESHOLD,
    max_amount: int = LARGE_AMOUNT_THRESHOLD,
    max_gap_days: int = 3,
    min_deposits: int = 3,
) -> DataFrame:
    """Find runs of at least `min_deposits` deposits from `min_amount` to `max_amount`, at most `max_gap_days` apart."""
    near_limit_deposits = filter_dated_transactions(tx).filter(
        is_transaction_type(DEPOSIT) & is_near_limit(min_amount, max_amount)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("transaction_date")
    return (
        daily_flows(near_limit_deposits)
        .withColumn(
            "gap",
            F.datediff(
                "transaction_date", F.lag("transaction_date").over(customer_window)
            ),
        )
        .withColumn(
            "run", F.count_if(F.col("gap") > max_gap_days).over(customer_window)
        )
        .groupBy("customer_id", "run")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("transaction_count").alias("deposit_count"),
            total("daily_deposits").alias("deposit_total"),
        )
        .filter(F.col("deposit_count") >= min_deposits)
        .drop("run")
    )


def round_trip_transfers(tx: DataFrame, max_days: int = 7) -> DataFrame:
    """Find transfers whose receiver sends the same amount back within `max_days`, with the earliest return transfer.

    Transfers are partitioned by customer pair and amount, in chronological order. Each row looks ahead to
    the next transfer in the opposite direction, which avoids a self-join.
    """
    endpoint_cols = ["customer_id", "destination_customer"]
    transfers = filter_dated_positive_transfers(tx).select(
        "transaction_id",
        *endpoint_cols,
        "amount",
        "transaction_date",
        F.least(*endpoint_cols).alias("lower"),
        F.greatest(*endpoint_cols).alias("upper"),
    )
    is_from_lower_id = F.col("customer_id") == F.col("lower")
    sort_key = F.struct("transaction_date", "transaction_id")
    lookahead_aggs = {
        "next_up": (F.min, F.when(is_from_lower_id, sort_key)),
        "next_down": (F.min, F.when(~is_from_lower_id, sort_key)),
    }
    hot_keys = HotKeys(transfers, "lower", "upper", "amount")
    return_transfer = F.when(is_from_lower_id, F.col("next_down")).otherwise(
        F.col("next_up")
    )
    return (
        with_running_aggregates(
            transfers,
            hot_keys,
            "transaction_date",
            "transaction_id",
            lookahead_aggs,
            backwards=True,
        )
        .select(
            "transaction_id",
            *endpoint_cols,
            "amount",
            return_transfer["transaction_id"].alias("return_transaction_id"),
            F.datediff(return_transfer["transaction_date"], "transaction_date").alias(
                "days_to_return"
            ),
        )
        .filter(F.col("days_to_return") <= max_days)
    )
