"""Balance jobs: histories and statements derived from the ledger, and maintenance of stored balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    ACTIVITY_MONTHS,
    LARGE_AMOUNT_THRESHOLD,
    STATISTICS_MONTHS,
)
from bursar.functions.dates import (
    EXTRACT_DATE,
    day_before,
    lookback_start,
    shift_months,
)
from bursar.operators import balances, feed, flows, period_end, stored_balances
from bursar.operators.loading import append_rows
from bursar.sources.extracts import read_table, read_tables
from bursar.sources.live_tables import LiveTable, block_by_day, block_by_id
from bursar.sources.parallel import run_in_parallel
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize, scratch_scope
from bursar.sources.warehouse import Warehouse

DAILY_BALANCES = LiveTable(
    "daily_closing_balance",
    "customer_id bigint, balance_date date, transaction_count bigint, net_change decimal(22,2),"
    " closing_balance decimal(22,2)",
    block_by_day("balance_date", days=32),
    ["customer_id", "balance_date"],
)
# The balance has higher precision than in the extract, because rolling it forward can overflow that type.
ACCOUNT_BALANCES = LiveTable(
    "account_balance",
    "customer_id bigint, balance decimal(22,2), last_update date",
    block_by_id("customer_id"),
    ["customer_id"],
)
MERGED_TRANSACTIONS = "daily_closing_balance_additions"
ARCHIVE = "ledger_archive"
LIVE_LEDGER = "ledger_live"
CARRY_FORWARD = "ledger_carry_forward"


def ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's balance from the full ledger."""
    return flows.account_balance(read_table(spark, data_dir, "bank_transactions"))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's running balance after it."""
    return balances.running_balance(read_table(spark, data_dir, "bank_transactions"))


def latest_balances(
    spark: SparkSession, data_dir: str, *, closing_only: bool = False
) -> DataFrame:
    """Return the running balances on each customer's last active day."""
    return balances.latest_balance(
        read_table(spark, data_dir, "bank_transactions"), closing_only
    )


def daily_closing_balance(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Publish the daily balance table, with one closing balance per customer and active day."""
    tx = read_table(spark, data_dir, "bank_transactions")
    with Warehouse(spark, warehouse).run() as run:
        if MERGED_TRANSACTIONS in run.warehouse.tables:
            # The rebuilt table contains no feed data, so earlier restatements must be reapplied.
            run.replace(
                MERGED_TRANSACTIONS, run.warehouse.read(MERGED_TRANSACTIONS).limit(0)
            )
        return run.replace(DAILY_BALANCES.name, balances.daily_closing_balance(tx))


@scratch_scope()
def daily_balance_table_refresh(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the bank's `daily_balance` table from the ledger, preserving record IDs by customer and date.

    Rows whose balance overflows the column type go to `daily_balance_overflow`.
    """
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    daily_balances = materialize(
        stored_balances.compute_known_customer_daily_balances(customers, tx)
    )
    table = TABLES["daily_balance"]
    with Warehouse(spark, warehouse).run() as run:
        existing_balances = run.warehouse.read_or_empty(table.name, table.schema)
        run.replace(
            "daily_balance_overflow", daily_balances.filter("NOT fits").drop("fits")
        )
        return run.replace(
            table.name,
            table.conform(
                stored_balances.with_record_ids(
                    daily_balances.filter("fits"), existing_balances
                )
            ),
        )


@scratch_scope()
def daily_balance_restatement(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Merge the feed into the stored daily balances and return the inserted or restated rows.

    Merged transactions are persisted along with the balances, which makes reruns idempotent.
    """
    tx, messages, customers = read_tables(
        spark, data_dir, "bank_transactions", "transaction_feed", "bank_customers"
    )
    store = Warehouse(spark, warehouse)
    stored_row_count = _seed_daily_balances(store, tx)
    applied_tx = append_rows(
        tx,
        store.read_or_empty(MERGED_TRANSACTIONS, tx.schema),
        TABLES["bank_transactions"],
    )
    valid_messages = feed.with_validation_errors(
        materialize(messages.distinct()), customers, applied_tx
    ).filter(F.col("fault").isNull())
    new_tx = feed.deduplicate_transactions(
        flows.filter_dated_transactions(feed.parse_messages(valid_messages))
    ).select(tx.columns)
    with store.run() as run:
        appended_tx = run.append(MERGED_TRANSACTIONS, new_tx)
        changes = stored_balances.restate_daily_balances(
            DAILY_BALANCES.read(store), appended_tx, stored_row_count
        )
        restated_balances = run.replace("restated_days", changes)
        DAILY_BALANCES.update(run, restated_balances, row_count=stored_row_count)
    return stored_balances.build_restatement_report(restated_balances)


def _seed_daily_balances(store: Warehouse, tx: DataFrame) -> int:
    """Seed the daily balance table from the ledger if it does not exist, and return its approximate row count."""
    if DAILY_BALANCES.name in store.tables:
        return DAILY_BALANCES.read(store).count()
    observation = Observation()
    DAILY_BALANCES.seed(
        store,
        balances.daily_closing_balance(tx).observe(
            observation, F.count("*").alias("days")
        ),
    )
    return observation.get["days"]


def balance_jumps(
    spark: SparkSession, data_dir: str, *, threshold: int = LARGE_AMOUNT_THRESHOLD
) -> DataFrame:
    """Find days with a large increase or decrease in a customer's balance."""
    return balances.balance_jumps(
        read_table(spark, data_dir, "bank_transactions"), threshold
    )


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = STATISTICS_MONTHS,
) -> DataFrame:
    """Compute each customer's mean, minimum and maximum balance over the lookback window, including inactive days."""
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return balances.average_daily_balance(
        customers, tx, lookback_start(as_of, months), day_before(as_of)
    )


def overdraft_episodes(
    spark: SparkSession, data_dir: str, *, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find each period in which a customer's balance was negative, with its duration and peak overdraft."""
    return balances.overdraft_episodes(
        read_table(spark, data_dir, "bank_transactions"), day_before(as_of)
    )


def value_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's value tier history as validity intervals."""
    return balances.value_tier_history(read_table(spark, data_dir, "bank_transactions"))


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    months: int = ACTIVITY_MONTHS,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each customer's statements for the last `months` complete months.

    The table is partitioned by month, so a run with `months=1` overwrites only that month's partition.
    """
    customers, tx = read_tables(spark, data_dir, "bank_customers", "bank_transactions")
    statement_months = [
        shift_months(as_of.replace(day=1), offset) for offset in range(-months, 0)
    ]
    statements = balances.monthly_statements(
        customers, tx, statement_months[0], statement_months[-1]
    )
    with Warehouse(spark, warehouse).run() as run:
        return run.replace_partitions(
            "monthly_statements", statements, "month_start", statement_months
        )


@scratch_scope()
def account_balance_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Upsert account balances through the day before `as_of`, and return every balance with its `merge_action`."""
    opening_balances, tx, customers = read_tables(
        spark, data_dir, "account_balance", "bank_transactions", "bank_customers"
    )
    store = Warehouse(spark, warehouse)
    ACCOUNT_BALANCES.seed(store, opening_balances)
    updated_balances = stored_balances.roll_forward_balances(
        ACCOUNT_BALANCES.read(store), customers, tx, day_before(as_of)
    )
    with store.run() as run:
        changes = run.replace("account_balance_changes", updated_balances)
        ACCOUNT_BALANCES.update(run, changes)
    merge_actions = changes.select("customer_id", "merge_action")
    return (
        ACCOUNT_BALANCES.read(store)
        .join(merge_actions, "customer_id", "left")
        .fillna(stored_balances.UNCHANGED)
    )


@scratch_scope()
def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Archive transactions from before the reporting year, and carry each customer's totals forward.

    Later runs are incremental: they load transactions that are new to the warehouse and archive only
    those now older than the cutoff. Archived transactions are never restored to the live ledger.
    """
    tx = read_table(spark, data_dir, "bank_transactions")
    store = Warehouse(spark, warehouse)
    archived_tx, live_tx = (
        store.read_or_empty(table, tx.schema) for table in (ARCHIVE, LIVE_LEDGER)
    )
    if LIVE_LEDGER in store.tables:
        tx = live_tx.unionByName(
            materialize(
                tx.join(archived_tx.unionByName(live_tx), "transaction_id", "left_anti")
            )
        )
    tx_to_archive, current_tx = period_end.split_ledger(
        tx, lookback_start(as_of, ACTIVITY_MONTHS)
    )
    carry_forward = store.read_or_empty(CARRY_FORWARD, period_end.CARRY_FORWARD_SCHEMA)
    with store.run() as run:
        newly_archived_tx, live_tx = run_in_parallel(
            spark,
            lambda: run.append(ARCHIVE, tx_to_archive),
            lambda: run.replace(LIVE_LEDGER, current_tx),
        )
        return run.replace(
            CARRY_FORWARD,
            period_end.update_carry_forward(
                carry_forward, archived_tx, newly_archived_tx, live_tx
            ),
        )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored account balance against the ledger and report the difference."""
    return stored_balances.balance_reconciliation(
        *read_tables(spark, data_dir, "account_balance", "bank_transactions")
    )
