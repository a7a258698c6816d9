"""Streaming jobs over the ledger: balances, large-flow alerts and the high-risk watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.bank_rules import is_high_risk, value_tier
from bursar.functions.money import signed_amount, total
from bursar.operators.day_tallies import (
    DAILY_COUNTS_SCHEMA,
    aggregate_daily_counts,
    build_daily_count_rows,
    compute_fraud_count_deltas,
    find_hot_customer_days,
)
from bursar.operators.flows import (
    CUSTOMER_DAY_KEY,
    daily_flows,
    filter_dated_transactions,
    is_large_flow_day,
    filter_non_null_customer,
)
from bursar.operators.signals import FRAUD_COUNTS
from bursar.sources.extracts import (
    FILES_PER_BATCH,
    is_columnar,
    read_table,
    stream_table,
)
from bursar.sources.live_tables import LiveTable, block_by_day, block_by_id
from bursar.sources.parallel import run_in_parallel
from bursar.sources.scratch import materialize
from bursar.sources.warehouse import Run, Warehouse
from bursar.streaming.runner import run_stream

BALANCES = LiveTable(
    "live_balances",
    "customer_id bigint, transaction_count bigint, balance decimal(22,2), last_transaction_date date,"
    " customer_category string",
    block_by_id("customer_id"),
    ["customer_id"],
)
ALERTS = LiveTable(
    "large_flow_alerts",
    "customer_id bigint, transaction_date date, daily_deposits decimal(22,2), daily_withdrawals decimal(22,2),"
    " country string, is_vip boolean",
    block_by_day("transaction_date", days=32),
    CUSTOMER_DAY_KEY,
)

_COUNTS_SCHEMA = "customer_id bigint, cross_country_withdrawals bigint, duplicate_transactions bigint, self_transfers bigint"
DAILY_COUNTS = LiveTable(
    "watchlist_days",
    DAILY_COUNTS_SCHEMA,
    block_by_day("transaction_date"),
    CUSTOMER_DAY_KEY,
)
COUNTS = LiveTable(
    "watchlist_counts", _COUNTS_SCHEMA, block_by_id("customer_id"), ["customer_id"]
)
WATCHLIST = LiveTable(
    "high_risk_watchlist", _COUNTS_SCHEMA, block_by_id("customer_id"), ["customer_id"]
)


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `live_balances`: each customer's balance, value tier and latest transaction date."""
    balances = (
        filter_non_null_customer(
            stream_table(spark, data_dir, "bank_transactions", files_per_batch)
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transaction_count"),
            total(signed_amount()).alias("balance"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        .withColumn("customer_category", value_tier(F.col("balance")))
    )
    store = Warehouse(spark, warehouse)
    run_stream(store, "account_balances", balances, BALANCES.update, every)
    return BALANCES.read(store)


def stream_large_flow_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `large_flow_alerts`: upsert alerts for suspicious customer-days, and retract those cleared by a reversal."""
    daily_totals = daily_flows(
        filter_dated_transactions(
            stream_table(spark, data_dir, "bank_transactions", files_per_batch)
        )
    )
    customers = read_table(spark, data_dir, "bank_customers").select(
        "customer_id", "country", "is_vip"
    )

    def process_batch(run: Run, updated_totals: DataFrame) -> None:
        alerts = materialize(
            updated_totals.filter(is_large_flow_day()).join(
                customers, "customer_id", "left"
            )
        )
        ALERTS.update(run, alerts, removed=updated_totals)

    store = Warehouse(spark, warehouse)
    run_stream(
        store,
        "large_flow_alerts",
        daily_totals.drop("transaction_count", "net_change"),
        process_batch,
        every,
    )
    return ALERTS.read(store)


def stream_high_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `high_risk_watchlist`: the customers with any fraud count above its threshold."""
    tx = filter_non_null_customer(
        stream_table(spark, data_dir, "bank_transactions", files_per_batch)
    )
    store = Warehouse(spark, warehouse)
    # With no stored days to look up, the first batch is scanned too few times to be worth materializing, unless it is text.
    is_text_source = not is_columnar(spark, data_dir, "bank_transactions")
    run_stream(
        store,
        "high_risk_watchlist",
        tx,
        _update_watchlist,
        every,
        copy_first_batch=is_text_source,
    )
    return WATCHLIST.read(store)


def _update_watchlist(run: Run, tx: DataFrame) -> None:
    """Merge the batch into the counts of the affected customer-days, and add the deltas to the stored fraud counts.

    A new row can only cause earlier rows from the same day to be flagged, so only the batch's dates
    are read. Counts never decrease, so customers are never removed from the watchlist.
    """
    store = run.warehouse
    previous_daily_counts = materialize(
        DAILY_COUNTS.matching(store, filter_dated_transactions(tx), *CUSTOMER_DAY_KEY)
    )
    daily_count_rows = previous_daily_counts.unionByName(build_daily_count_rows(tx))
    hot_keys = find_hot_customer_days(daily_count_rows)
    updated_daily_counts = DAILY_COUNTS.update_computed(
        run, aggregate_daily_counts(daily_count_rows, hot_keys)
    )
    deltas = materialize(
        compute_fraud_count_deltas(
            previous_daily_counts, updated_daily_counts, tx, hot_keys
        )
    )
    counts_and_deltas = COUNTS.matching(store, deltas, "customer_id").unionByName(
        deltas
    )
    counts = materialize(
        counts_and_deltas.groupBy("customer_id").agg(
            *[F.sum(name).alias(name) for name in FRAUD_COUNTS]
        )
    )
    run_in_parallel(
        store.spark,
        lambda: COUNTS.update(run, counts),
        lambda: WATCHLIST.update(run, counts.filter(is_high_risk())),
    )
