"""Operators that keep stored balances in sync with the ledger: roll-forward, reconciliation and restatement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import AMOUNT_TYPE, TOTAL_TYPE, coalesce_total, sum_or_zero
from bursar.operators.balances import (
    daily_changes,
    daily_closing_balance,
    running_total,
)
from bursar.operators.flows import daily_flows, filter_dated_transactions
from bursar.scale.joins import fits_broadcast, sized_join
from bursar.scale.running import with_row_number
from bursar.scale.sizing import repartition_by_size
from bursar.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def roll_forward_balances(
    stored_balances: DataFrame, customers: DataFrame, tx: DataFrame, end_date: date
) -> DataFrame:
    """Return the `account_balance` rows to upsert for known customers with transactions since their last update.

    `last_update` is set to `end_date`, so rerunning after the upsert returns no rows.
    """
    existing_balances = stored_balances.withColumn("merge_action", F.lit(UPDATED))
    is_new = F.col("last_update").isNull() | (
        F.col("balance_date") > F.col("last_update")
    )
    return (
        daily_changes(tx.filter(F.col("transaction_date") <= end_date))
        .join(existing_balances, "customer_id", "left")
        .filter(is_new)
        .groupBy("customer_id", "balance", "merge_action")
        .agg(sum_or_zero("net_change").alias("change"))
        .join(customers.select("customer_id"), "customer_id")
        .select(
            "customer_id",
            (coalesce_total("balance") + F.col("change"))
            .cast(TOTAL_TYPE)
            .alias("balance"),
            F.lit(end_date).alias("last_update"),
            F.coalesce("merge_action", F.lit(INSERTED)).alias("merge_action"),
        )
    )


def balance_reconciliation(stored_balances: DataFrame, tx: DataFrame) -> DataFrame:
    """Compare each stored balance with the ledger as of `last_update`, or with the full ledger if that is null."""
    is_in_period = F.col("last_update").isNull() | (
        F.col("transaction_date") <= F.col("last_update")
    )
    difference = F.col("difference")
    finding = (
        F.when(difference.isNull(), "no_stored_balance")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return (
        daily_flows(tx)
        .join(stored_balances, "customer_id", "full")
        .groupBy("customer_id", F.col("balance").alias("stored_balance"))
        .agg(
            sum_or_zero(F.when(is_in_period, F.col("net_change"))).alias(
                "ledger_balance"
            )
        )
        .withColumn(
            "difference",
            (F.col("stored_balance") - F.col("ledger_balance")).cast(TOTAL_TYPE),
        )
        .withColumn("finding", finding)
    )


def compute_known_customer_daily_balances(
    customers: DataFrame, tx: DataFrame
) -> DataFrame:
    """Compute the closing `balance` per known customer and active day; `fits` is false on `AMOUNT_TYPE` overflow."""
    daily_balances = daily_closing_balance(tx).join(
        customers, "customer_id", "left_semi"
    )
    fits_amount_type = F.col("closing_balance").try_cast(AMOUNT_TYPE).isNotNull()
    return daily_balances.select(
        "customer_id",
        F.col("closing_balance").alias("balance"),
        "balance_date",
        fits_amount_type.alias("fits"),
    )


def with_record_ids(daily_balances: DataFrame, stored_balances: DataFrame) -> DataFrame:
    """Add `record_id`, reusing stored IDs by customer and date and numbering new rows after the max stored ID."""
    join_keys = ["customer_id", "balance_date"]
    joined = materialize(
        daily_balances.join(
            stored_balances.select(*join_keys, "record_id"), join_keys, "left"
        )
    )
    max_record_id = stored_balances.agg(F.max("record_id")).first()[0] or 0
    is_new = F.col("record_id").isNull()
    new_rows = with_row_number(
        joined.filter(is_new), "record_id", "customer_id", [F.col("balance_date")]
    )
    return joined.filter(~is_new).unionByName(
        new_rows.withColumn("record_id", F.col("record_id") + max_record_id)
    )


def restate_daily_balances(
    daily_balances: DataFrame, new_tx: DataFrame, stored_row_count: int | None = None
) -> DataFrame:
    """Return the daily closing balance rows that `new_tx` inserts or updates, each with its `old_balance`.

    A backdated transaction changes all of its customer's later closing balances. Only the stored
    rows of customers with new transactions are processed, and the ledger is not rescanned.
    Pass `stored_row_count`, the approximate size of `daily_balances`, to avoid counting it.
    """
    new_changes = daily_changes(new_tx).withColumn("added", F.lit(True))
    combined = daily_balances.withColumn("added", F.lit(False)).unionByName(
        new_changes, allowMissingColumns=True
    )
    first_new_dates = (
        filter_dated_transactions(new_tx)
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("first_day"))
    )
    row_count = (
        daily_balances.count() if stored_row_count is None else stored_row_count
    ) + new_tx.count()
    # In a shuffle join, the same tasks sort and then aggregate the rows, so size for twice the row count.
    affected_rows = sized_join(
        combined, first_new_dates, ["customer_id"], "inner", 2 * row_count
    )
    if fits_broadcast(first_new_dates):
        affected_rows = repartition_by_size(affected_rows, row_count, "customer_id")
    # Rows before a customer's first new date cannot change, so sum them into one opening row with a null date.
    restatement_date = F.when(
        F.col("balance_date") >= F.col("first_day"), F.col("balance_date")
    )
    return (
        affected_rows.groupBy("customer_id", restatement_date.alias("balance_date"))
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            sum_or_zero("net_change").alias("net_change"),
            F.max("closing_balance").alias("old_balance"),
            F.bool_or("added").alias("added"),
        )
        .withColumn("closing_balance", running_total("net_change"))
        .filter(F.col("balance_date").isNotNull())
        .filter(F.col("added") | (F.col("closing_balance") != F.col("old_balance")))
        .drop("added")
    )


def build_restatement_report(restated_balances: DataFrame) -> DataFrame:
    """Return the rows from `restate_daily_balances` whose closing balance is new or changed."""
    return restated_balances.filter(
        ~F.col("old_balance").eqNullSafe(F.col("closing_balance"))
    ).select(
        "customer_id",
        "balance_date",
        "old_balance",
        F.col("closing_balance").alias("new_balance"),
        F.when(F.col("old_balance").isNull(), INSERTED)
        .otherwise(UPDATED)
        .alias("merge_action"),
    )
