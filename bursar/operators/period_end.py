"""The end of a period: the closing summary, and archiving old transactions with their totals carried forward."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import signed_amount, total
from bursar.functions.nulls import count_or_zero, is_true
from bursar.operators.flows import (
    CUSTOMER_DAY_KEY,
    SharedLedger,
    large_flow_days,
    filter_non_null_customer,
)
from bursar.operators.signals import FRAUD_COUNTS, fraud_signal_counts
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, filter_matching_rows, with_membership
from bursar.sources.scratch import materialize

CARRY_FORWARD_SCHEMA = (
    "customer_id bigint, live_count bigint, archived_count bigint, carried_balance decimal(22,2),"
    " suspicious_days bigint, cross_country_withdrawals bigint, duplicate_transactions bigint, self_transfers bigint"
)

_DAY_COUNT_COLUMNS = ("suspicious_days", *FRAUD_COUNTS)
_ACTIVITY_COLUMNS = (
    "total_deposits",
    "total_withdrawals",
    "final_balance",
    "customer_category",
    "suspicious_activity_count",
)


def build_closing_summary(
    ledger: SharedLedger,
    posted: DataFrame,
    activity_report: DataFrame,
    risk_report: DataFrame,
) -> DataFrame:
    """Each customer's number of transactions, in all and among those `posted`, beside both reports' main figures.

    Only transactions within the range of the posted ids are joined, and as ids are unique, none is hot.
    """
    tx = ledger.rows.select("transaction_id", "customer_id")
    lowest, highest = posted.agg(
        F.min("transaction_id"), F.max("transaction_id")
    ).first()
    in_range = F.col("transaction_id").between(F.lit(lowest), F.lit(highest))
    counts = (
        with_membership(
            tx.filter(in_range), posted, "transaction_id", "posted", ledger.hot.cold()
        )
        .unionByName(tx.filter(~is_true(in_range)).withColumn("posted", F.lit(False)))
        .groupBy("customer_id")
        .agg(
            F.count_if("posted").alias("posted_transactions"),
            F.count("*").alias("ledger_transactions"),
        )
    )
    risks = risk_report.select("customer_id", *FRAUD_COUNTS, "risk_level").distinct()
    return (
        activity_report.join(counts, "customer_id", "left")
        .join(risks, "customer_id")
        .select(
            "customer_id",
            *map(count_or_zero, counts.columns[1:]),
            *_ACTIVITY_COLUMNS,
            *FRAUD_COUNTS,
            "risk_level",
        )
    )


def split_ledger(tx: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """The transactions to archive, and all the others.

    Those dated before `cutoff` go, except on a customer's last active day, which the fraud report shows.
    """
    is_old = is_true(
        F.col("customer_id").isNotNull() & (F.col("transaction_date") < cutoff)
    )
    last_days = tx.groupBy("customer_id").agg(
        F.max("transaction_date").alias("transaction_date")
    )
    old = tx.filter(is_old)
    dormant = materialize(last_days.filter(is_old))
    hot = HotKeys(old, *CUSTOMER_DAY_KEY)
    aged, kept = (
        lookup_join(old, dormant, CUSTOMER_DAY_KEY, how, hot).select(tx.columns)
        for how in ("left_anti", "left_semi")
    )
    return aged, tx.filter(~is_old).unionByName(kept)


def update_carry_forward(
    carried: DataFrame, archive: DataFrame, moved: DataFrame, live: DataFrame
) -> DataFrame:
    """The totals `carried` for the `archive` so far, brought up to date for the rows `moved` into it.

    A late row can change the signals of a day that is archived already. Such days are counted again
    and their old counts taken off; the rest of the archive takes no part.
    """
    reopened = materialize(filter_matching_rows(archive, moved, CUSTOMER_DAY_KEY[::-1]))
    parts = [
        carried.drop("live_count"),
        filter_non_null_customer(live).select(
            "customer_id", F.lit(1).alias("live_count")
        ),
        moved.select(
            "customer_id",
            F.lit(1).alias("archived_count"),
            signed_amount().alias("carried_balance"),
        ),
        _compute_signal_counts(reopened.unionByName(moved)),
        _compute_signal_counts(reopened).withColumns(
            {name: -F.col(name) for name in _DAY_COUNT_COLUMNS}
        ),
    ]
    counts = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("live_count", "archived_count", *_DAY_COUNT_COLUMNS)
    }
    sums = {**counts, "carried_balance": total("carried_balance")}
    return (
        _union_by_name(parts)
        .groupBy("customer_id")
        .agg(*[sums[name].alias(name) for name in carried.columns[1:]])
    )


def _compute_signal_counts(tx: DataFrame) -> DataFrame:
    days = large_flow_days(tx).select("customer_id", F.lit(1).alias("suspicious_days"))
    return _union_by_name([days, fraud_signal_counts(tx)])


def _union_by_name(parts: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
