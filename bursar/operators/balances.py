"""Balances over time, derived from the ledger alone and starting from zero."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bursar.functions.bank_rules import LARGE_AMOUNT_THRESHOLD, value_tier
from bursar.functions.dates import explode_months, month_end, month_start
from bursar.functions.money import (
    DEPOSIT,
    TOTAL_TYPE,
    WITHDRAWAL,
    amount_for_type,
    coalesce_total,
    signed_amount,
    total,
)
from bursar.functions.nulls import count_or_zero
from bursar.operators.flows import (
    CUSTOMER_DAY_KEY,
    daily_flows,
    filter_dated_transactions,
    filter_non_null_customer,
)
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.running import with_running_aggregates


def customer_daily_window() -> WindowSpec:
    """Return a per-customer window ordered by date. Partitions hold at most one row per day, even for hot keys."""
    return Window.partitionBy("customer_id").orderBy("balance_date")


def running_total(change: Column | str) -> Column:
    """Return the cumulative sum of a daily column per customer; 0 before the first non-null value."""
    return coalesce_total(
        F.sum(change).over(
            customer_daily_window().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
    )


def select_postings(tx: DataFrame) -> DataFrame:
    """Select the transaction columns needed to compute balances."""
    return tx.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        signed_amount().alias("signed_amount"),
    )


def running_balance(tx: DataFrame) -> DataFrame:
    """Compute the balance after each transaction, ordered by date (nulls last) and ID; null until the first amount."""
    postings = select_postings(filter_non_null_customer(tx))
    aggregates = {"balance": (F.sum, F.col("signed_amount"))}
    hot_keys = HotKeys(postings, "customer_id")
    balances = with_running_aggregates(
        postings,
        hot_keys,
        "transaction_date",
        "transaction_id",
        aggregates,
        inclusive=True,
    )
    return balances.withColumn("balance", F.col("balance").cast(TOTAL_TYPE))


def latest_balance(tx: DataFrame, closing_only: bool = False) -> DataFrame:
    """Return the balance after each transaction on the customer's last date, or only the last if `closing_only`."""
    dated_tx = filter_dated_transactions(tx).drop("location", "destination_customer")
    hot_keys = HotKeys(dated_tx, *CUSTOMER_DAY_KEY)
    last_day_tx = with_group_totals(
        dated_tx, hot_keys.first(1), {"customer_id": ledger_end_aggregates()}
    ).filter(is_on_last_day())
    return with_latest_balance(last_day_tx, hot_keys, closing_only).select(
        "transaction_id", *CUSTOMER_DAY_KEY, "latest_balance"
    )


def ledger_end_aggregates() -> dict[str, Column]:
    """Return aggregates over a customer's dated transactions: last date, closing balance and non-null amount count."""
    dated_amount = F.when(F.col("transaction_date").isNotNull(), signed_amount())
    return {
        "last_date": F.max("transaction_date"),
        "closing": F.sum(dated_amount),
        "amounts": F.count(dated_amount),
    }


def is_on_last_day() -> Column:
    """Return whether a transaction is on its customer's last date. Requires the `ledger_end_aggregates` columns."""
    return F.col("transaction_date") == F.col("last_date")


def with_latest_balance(
    last_day_tx: DataFrame, hot_keys: HotKeys, closing_only: bool = False
) -> DataFrame:
    """Add `latest_balance` to the last day's transactions by subtracting later amounts from the closing balance.

    Requires the `ledger_end_aggregates` columns.
    """
    aggregates = {
        "later_change": (F.sum, signed_amount()),
        "later_amounts": (F.sum, F.col("amount").isNotNull().cast("int")),
    }
    reverse_totals = with_running_aggregates(
        last_day_tx,
        hot_keys,
        "transaction_date",
        "transaction_id",
        aggregates,
        backwards=True,
    )
    if closing_only:
        reverse_totals = reverse_totals.filter(F.col("later_amounts").isNull())
    has_balance = F.col("amounts") > F.coalesce("later_amounts", F.lit(0))
    balance = F.when(
        has_balance, F.col("closing") - coalesce_total("later_change")
    ).cast(TOTAL_TYPE)
    return reverse_totals.select(*last_day_tx.columns, balance.alias("latest_balance"))


def daily_changes(tx: DataFrame) -> DataFrame:
    """Return the transaction count and net change per customer and active day, treating null amounts as 0."""
    return daily_flows(filter_dated_transactions(tx)).select(
        "customer_id",
        F.col("transaction_date").alias("balance_date"),
        "transaction_count",
        coalesce_total("net_change").alias("net_change"),
    )


def daily_closing_balance(tx: DataFrame) -> DataFrame:
    """Compute the closing balance per customer and active day."""
    return daily_changes(tx).withColumn("closing_balance", running_total("net_change"))


def balance_jumps(tx: DataFrame, threshold: int = LARGE_AMOUNT_THRESHOLD) -> DataFrame:
    """Return the days on which the closing balance changes by more than `threshold` in either direction."""
    return (
        daily_closing_balance(tx)
        .select(
            "customer_id",
            "balance_date",
            F.lag("balance_date").over(customer_daily_window()).alias("previous_date"),
            (F.col("closing_balance") - F.col("net_change"))
            .cast(TOTAL_TYPE)
            .alias("previous_balance"),
            "closing_balance",
            F.col("net_change").alias("balance_change"),
        )
        .filter(F.abs("balance_change") > threshold)
    )


def average_daily_balance(
    customers: DataFrame, tx: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute every customer's mean, minimum and maximum closing balance and days overdrawn over a period.

    No rows are generated for inactive days. Instead, each closing balance is weighted by its duration in days.
    """
    period_days = (last_day - first_day).days + 1
    clipped_date = F.greatest("transaction_date", F.lit(first_day))
    tx_through_period = tx.filter(F.col("transaction_date") <= last_day).withColumn(
        "transaction_date", clipped_date
    )
    valid_to = F.coalesce(
        F.lead("balance_date").over(customer_daily_window()),
        F.date_add(F.lit(last_day), 1),
    )
    balance = F.col("closing_balance")
    days = F.col("days")
    balance_stats = (
        daily_closing_balance(tx_through_period)
        .withColumn("days", F.datediff(valid_to, "balance_date"))
        .groupBy("customer_id")
        .agg(
            F.sum(balance * days).alias("balance_days"),
            F.sum(days).alias("days"),
            F.min(balance).alias("lowest"),
            F.max(balance).alias("highest"),
            F.sum(F.when(balance < 0, days)).cast("int").alias("days_overdrawn"),
        )
    )
    initial_balance = F.when(days < period_days, 0)
    return customers.join(balance_stats, "customer_id", "left").select(
        "customer_id",
        F.coalesce(
            F.col("balance_days").cast("double") / period_days, F.lit(0.0)
        ).alias("average_balance"),
        coalesce_total(F.least("lowest", initial_balance)).alias("lowest_balance"),
        coalesce_total(F.greatest("highest", initial_balance)).alias("highest_balance"),
        count_or_zero("days_overdrawn"),
    )


def overdraft_episodes(tx: DataFrame, last_day: date) -> DataFrame:
    """Find each customer's periods of consecutive days with a negative closing balance, through `last_day`."""
    is_overdrawn = F.col("closing_balance") < 0
    episode_end = F.coalesce("recovered_on", F.date_add(F.lit(last_day), 1))
    return (
        daily_closing_balance(tx.filter(F.col("transaction_date") <= last_day))
        .withColumns(
            {
                "next_date": F.lead("balance_date").over(customer_daily_window()),
                "episode": F.count_if(~is_overdrawn).over(customer_daily_window()),
            }
        )
        .filter(is_overdrawn)
        .groupBy("customer_id", "episode")
        .agg(
            F.min("balance_date").alias("start_date"),
            F.max_by("next_date", "balance_date").alias("recovered_on"),
            F.min("closing_balance").alias("lowest_balance"),
        )
        .withColumn("days_overdrawn", F.datediff(episode_end, "start_date"))
        .select(
            "customer_id",
            "start_date",
            "recovered_on",
            "days_overdrawn",
            "lowest_balance",
        )
    )


def value_tier_history(tx: DataFrame) -> DataFrame:
    """Build each customer's gapless SCD Type 2 tier history; `valid_to` is exclusive and null for the current tier."""
    return (
        daily_closing_balance(tx)
        .withColumn("customer_category", value_tier(F.col("closing_balance")))
        .withColumn(
            "previous_category",
            F.lag("customer_category").over(customer_daily_window()),
        )
        .filter(~F.col("customer_category").eqNullSafe(F.col("previous_category")))
        .select(
            "customer_id",
            F.col("balance_date").alias("valid_from"),
            F.lead("balance_date").over(customer_daily_window()).alias("valid_to"),
            "customer_category",
            "previous_category",
            F.col("closing_balance").alias("entry_balance"),
        )
    )


def monthly_statements(
    customers: DataFrame, tx: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a statement for every customer and every month from `first_month` through `last_month`."""
    in_period = F.col("transaction_date") >= first_month
    monthly_movements = (
        tx.filter(F.col("transaction_date") <= month_end(last_month))
        .groupBy(
            "customer_id",
            F.greatest(month_start("transaction_date"), F.lit(first_month)).alias(
                "month"
            ),
        )
        .agg(
            F.struct(
                total(F.when(in_period, amount_for_type(DEPOSIT))).alias("deposits"),
                total(F.when(in_period, amount_for_type(WITHDRAWAL))).alias(
                    "withdrawals"
                ),
                total(F.when(in_period, signed_amount())).alias("net_change"),
                total(signed_amount()).alias("with_brought_forward"),
                F.count_if(in_period).alias("transaction_count"),
            ).alias("movement")
        )
        .groupBy("customer_id")
        # The map has at most one entry per statement month, so inactive months can be filled in after the join.
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "movement"))).alias(
                "by_month"
            )
        )
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("month_start")
    deposits = coalesce_total("deposits")
    withdrawals = coalesce_total("withdrawals")
    net_change = coalesce_total("net_change")
    return (
        customers.join(monthly_movements, "customer_id", "left")
        .select(
            "customer_id",
            "by_month",
            explode_months(first_month, last_month).alias("month_start"),
        )
        .withColumn("movement", F.try_element_at("by_month", "month_start"))
        .select("customer_id", "month_start", "movement.*")
        .withColumn(
            "closing_balance",
            coalesce_total(F.sum("with_brought_forward").over(cumulative_window)),
        )
        .select(
            "customer_id",
            "month_start",
            (F.col("closing_balance") - net_change)
            .cast(TOTAL_TYPE)
            .alias("opening_balance"),
            deposits.alias("deposits"),
            withdrawals.alias("withdrawals"),
            (deposits - withdrawals - net_change)
            .cast(TOTAL_TYPE)
            .alias("other_debits"),
            "closing_balance",
            count_or_zero("transaction_count"),
        )
    )
