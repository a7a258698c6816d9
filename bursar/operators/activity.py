"""Customer activity: the two activity reports, rankings, segment totals and summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    ACTIVITY_MONTHS,
    LARGE_AMOUNT_THRESHOLD,
    value_tier,
)
from bursar.functions.dates import is_in_lookback, filter_to_lookback
from bursar.functions.money import (
    AMOUNT_TYPE,
    DEPOSIT,
    TOTAL_TYPE,
    WITHDRAWAL,
    amount_for_type,
    is_transaction_type,
    total,
    sum_or_zero,
)
from bursar.functions.nulls import count_or_zero
from bursar.operators.flows import (
    SharedLedger,
    daily_flows,
    is_large_flow_day,
    transaction_summary,
)
from bursar.scale.running import with_row_number
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize

_IDS_PER_DATE = 10**11


def customer_activity_report(
    customers: DataFrame,
    tx: DataFrame | SharedLedger,
    as_of: date,
    months: int = ACTIVITY_MONTHS,
) -> DataFrame:
    """Report each customer's deposits and withdrawals in the window, lifetime balance and tier, and suspicious days.

    Totals are null for a customer with no rows in the lookback window, and 0 if only one type is
    missing. The window is applied by conditional aggregation, because the balance and the day count
    need all history and the ledger is scanned only once.
    """
    return _build_activity_report(
        customers,
        daily_flows(tx, other_types=0),
        is_in_lookback(as_of, months),
        F.lit(1),
    )


def customer_activity_report_lifetime(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Build the activity report over all history.

    Unlike in `customer_activity_report`, the total is null for a type the customer never used, and
    the suspicious count is the number of transactions on large-flow days rather than the number of days.
    """
    return _build_activity_report(
        customers, daily_flows(tx), F.lit(True), F.col("transaction_count")
    )


def _build_activity_report(
    customers: DataFrame, daily_totals: DataFrame, in_window: Column, day_weight: Column
) -> DataFrame:
    activity = daily_totals.groupBy("customer_id").agg(
        total(F.when(in_window, F.col("daily_deposits"))).alias("total_deposits"),
        total(F.when(in_window, F.col("daily_withdrawals"))).alias("total_withdrawals"),
        total("net_change").alias("final_balance"),
        F.sum(F.when(is_large_flow_day(), day_weight)).alias(
            "suspicious_activity_count"
        ),
    )
    return customers.join(activity, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "account_type",
        "total_deposits",
        "total_withdrawals",
        (F.col("total_deposits") - F.col("total_withdrawals"))
        .cast(TOTAL_TYPE)
        .alias("net_difference"),
        "final_balance",
        value_tier(F.col("final_balance")).alias("customer_category"),
        count_or_zero("suspicious_activity_count"),
    )


def top_customers_by_flow(
    customers: DataFrame,
    tx: DataFrame,
    as_of: date,
    tx_types: Sequence[str] = (DEPOSIT, WITHDRAWAL),
    k: int = 10,
) -> DataFrame:
    """Return the top `k` known customers per transaction type, by total amount in the last year.

    Spark applies the row number limit within each partition before the shuffle, so only `k` rows per
    partition reach the task that ranks a type.
    """
    totals = (
        filter_to_lookback(tx, as_of, ACTIVITY_MONTHS)
        .filter(is_transaction_type(*tx_types) & F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.array(*[total(amount_for_type(tx_type)) for tx_type in tx_types]).alias(
                "totals"
            )
        )
    )
    totals_by_type = F.explode(
        F.map_from_arrays(F.lit(list(tx_types)), "totals")
    ).alias("transaction_type", "total_amount")
    rank_window = Window.partitionBy("transaction_type").orderBy(
        F.desc("total_amount"), "customer_id"
    )
    return (
        totals.join(customers, "customer_id")
        .select("customer_id", "full_name", totals_by_type)
        .filter(F.col("total_amount").isNotNull())
        .withColumn("flow_rank", F.row_number().over(rank_window))
        .filter(F.col("flow_rank") <= k)
        .select(
            "transaction_type", "flow_rank", "customer_id", "full_name", "total_amount"
        )
    )


def most_active_customers(
    customers: DataFrame, tx: DataFrame, as_of: date
) -> DataFrame:
    """Rank all known customers who were active in the last year by transaction count.

    Ranks are computed per distinct count. N transactions allow at most sqrt(2N) distinct counts,
    under two million for a trillion, so the rank table is safe to sort in one task and to broadcast.
    """
    active_customers = (
        transaction_summary(tx, as_of)
        .join(customers, "customer_id")
        .select("customer_id", "full_name", "transaction_count")
    )
    higher_counts_window = Window.orderBy(F.desc("transaction_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        active_customers.groupBy("transaction_count")
        .count()
        .select(
            "transaction_count",
            (F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1).alias(
                "activity_rank"
            ),
        )
    )
    return active_customers.join(F.broadcast(ranks), "transaction_count").select(
        *active_customers.columns, "activity_rank"
    )


def vip_high_value_activity(
    customers: DataFrame, tx: DataFrame, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the count, sum and share of transactions above `threshold` by VIP status (vip, regular or unknown)."""
    high_value_amount = F.when(F.col("amount") > threshold, F.col("amount"))
    activity = tx.groupBy("customer_id").agg(
        F.count("*").alias("transactions"),
        F.count(high_value_amount).alias("high"),
        total(high_value_amount).alias("high_total"),
    )
    vip_group = (
        F.when(F.col("is_vip"), "vip")
        .when(~F.col("is_vip"), "regular")
        .otherwise("unknown")
    )
    return (
        customers.join(activity, "customer_id", "left")
        .fillna(0, ["transactions", "high"])
        .groupBy(vip_group.alias("vip_group"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("transactions").alias("transaction_count"),
            F.sum("high").alias("high_value_count"),
            sum_or_zero("high_total").alias("high_value_total"),
            F.count_if(F.col("high") > 0).alias("high_value_customers"),
        )
        .withColumn(
            "high_value_share", F.try_divide("high_value_count", "transaction_count")
        )
    )


def segment_activity_cube(
    customers: DataFrame, tx: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate last year's activity by country, account type and VIP flag, with all subtotals.

    `rolled_up` is the grouping ID, with a bit set for each rolled-up dimension, which distinguishes a
    subtotal from a real null. Pre-aggregating before the cube avoids expanding each customer row eightfold.
    """
    dimensions = ["country", "account_type", "is_vip"]
    totals = [
        sum_or_zero(name).alias(name)
        for name in ("total_deposits", "total_withdrawals")
    ]
    segment_totals = (
        customers.join(transaction_summary(tx, as_of), "customer_id", "left")
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("customers"),
            F.count("transaction_count").alias("active"),
            *totals,
        )
    )
    return (
        segment_totals.cube(dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("customers").alias("customer_count"),
            F.sum("active").alias("active_customers"),
            *totals,
        )
        .select(
            "rolled_up",
            *dimensions,
            "customer_count",
            "active_customers",
            "total_deposits",
            "total_withdrawals",
        )
    )


def customer_summaries(customers: DataFrame, tx: DataFrame, as_of: date) -> DataFrame:
    """Summarize lifetime count and volume and last year's flows per known customer.

    `fits` is false if any total would overflow `AMOUNT_TYPE`.
    """
    in_window = is_in_lookback(as_of, ACTIVITY_MONTHS)
    amount_exprs = {
        "total_amount": F.col("amount"),
        "total_deposits": F.when(in_window, amount_for_type(DEPOSIT)),
        "total_withdrawals": F.when(in_window, amount_for_type(WITHDRAWAL)),
    }
    max_abs_total = F.greatest(*[F.abs(name) for name in amount_exprs])
    return (
        tx.groupBy("customer_id")
        .agg(
            F.count("*").alias("total_transactions"),
            *[sum_or_zero(expr).alias(name) for name, expr in amount_exprs.items()],
        )
        .join(customers.select("customer_id"), "customer_id")
        .withColumns(
            {
                "summary_date": F.lit(as_of),
                "fits": max_abs_total.try_cast(AMOUNT_TYPE).isNotNull(),
            }
        )
    )


def build_summary_tables(
    summaries: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Build `transaction_stats` and `transaction_summary` from the `customer_summaries` rows that do not overflow.

    The surrogate key is the date (YYYYMMDD) followed by the customer's row number, so it is unique
    across dates and deterministic across reruns.
    """
    row_id = F.lit(int(f"{as_of:%Y%m%d}") * _IDS_PER_DATE) + F.col("position")
    keyed_summaries = materialize(
        with_row_number(summaries.filter("fits"), "position", "customer_id")
    ).withColumns(
        {"stat_id": row_id, "summary_id": row_id, "last_updated": F.col("summary_date")}
    )
    return TABLES["transaction_stats"].conform(keyed_summaries), TABLES[
        "transaction_summary"
    ].conform(keyed_summaries)
