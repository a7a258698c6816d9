"""State kept per customer and day to update the fraud counts incrementally as transactions arrive.

Each daily count holds either the `rows` for one `amount`, or the `rows` and `withdrawals` for one `location`.
Counts are additive, so hot customer-days are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import WITHDRAWAL, is_transaction_type
from bursar.functions.nulls import is_true
from bursar.operators.flows import CUSTOMER_DAY_KEY, filter_dated_transactions
from bursar.operators.signals import FRAUD_COUNTS, self_transfers
from bursar.scale.groups import aggregate_by_key
from bursar.scale.hot_keys import HotKeys

DAILY_COUNTS_SCHEMA = "customer_id bigint, transaction_date date, amount decimal(12,2), location string, rows bigint, withdrawals bigint"


def build_daily_count_rows(tx: DataFrame) -> DataFrame:
    """Build one row per transaction, which `aggregate_daily_counts` splits into amount and location counts."""
    withdrawal_flag = is_true(is_transaction_type(WITHDRAWAL)).cast("int")
    return filter_dated_transactions(tx).select(
        *CUSTOMER_DAY_KEY,
        "amount",
        "location",
        withdrawal_flag.alias("withdrawals"),
        F.lit(1).alias("rows"),
    )


def find_hot_customer_days(counts: DataFrame) -> HotKeys:
    """Estimate which customer-days have too many rows for one task. Reusable after `aggregate_daily_counts`."""
    return HotKeys(counts, *CUSTOMER_DAY_KEY)


def aggregate_daily_counts(
    counts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Aggregate counts to one row per amount and one row per location for each customer-day."""
    amount_struct = F.struct(
        "amount", F.lit(None).alias("location"), F.lit(0).alias("withdrawals")
    )
    location_struct = F.struct(F.lit(None).alias("amount"), "location", "withdrawals")

    def sum_counts(df: DataFrame) -> DataFrame:
        exploded = df.select(
            *CUSTOMER_DAY_KEY, F.inline(F.array(amount_struct, location_struct)), "rows"
        )
        grouped = exploded.dropna("all", subset=["amount", "location"]).groupBy(
            *CUSTOMER_DAY_KEY, "amount", "location"
        )
        return grouped.agg(
            F.sum("rows").alias("rows"), F.sum("withdrawals").alias("withdrawals")
        )

    return aggregate_by_key(
        counts,
        find_hot_customer_days(counts) if hot_keys is None else hot_keys,
        sum_counts,
    )


def compute_fraud_count_deltas(
    before: DataFrame, after: DataFrame, tx: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the increase in each customer's fraud counts caused by `tx`.

    `before` and `after` are the `aggregate_daily_counts` results for the affected days, without and with `tx`.
    To avoid sampling `after`, pass the `find_hot_customer_days` result for the counts it was aggregated from.
    """
    signed_counts = (
        _compute_daily_fraud_counts(after, 1, hot_keys)
        .unionByName(_compute_daily_fraud_counts(before, -1))
        .unionByName(
            self_transfers(tx).select("customer_id", F.lit(1).alias("self_transfers")),
            True,
        )
        .fillna(0, list(FRAUD_COUNTS))
    )
    deltas = signed_counts.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in FRAUD_COUNTS]
    )
    return deltas.filter(F.greatest(*FRAUD_COUNTS) > 0)


def _compute_daily_fraud_counts(
    counts: DataFrame, sign: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute cross-country and duplicate counts per customer-day, multiplied by `sign`.

    With withdrawals at one location, rows at all other locations count as cross-country. With
    withdrawals at several, every row with a location does.
    """
    rows = F.col("rows")
    has_location = F.col("location").isNotNull()
    has_withdrawal = F.col("withdrawals") > 0
    withdrawal_locations = F.count_if(has_withdrawal)
    all_location_rows = F.sum(F.when(has_location, rows))
    other_location_rows = F.sum(F.when(has_location & ~has_withdrawal, rows))

    def count_signals(df: DataFrame) -> DataFrame:
        return df.groupBy(CUSTOMER_DAY_KEY).agg(
            (
                sign
                * F.when(withdrawal_locations > 1, all_location_rows).when(
                    withdrawal_locations == 1, other_location_rows
                )
            ).alias("cross_country_withdrawals"),
            (sign * F.sum(F.when(~has_location & (rows > 1), rows))).alias(
                "duplicate_transactions"
            ),
        )

    # Drop amounts that occur only once in a day, since they contribute to neither count.
    candidates = counts.filter(has_location | (rows > 1))
    return aggregate_by_key(
        candidates,
        find_hot_customer_days(candidates) if hot_keys is None else hot_keys,
        count_signals,
    ).drop("transaction_date")
