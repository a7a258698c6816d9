"""Jobs that load extracts and the transaction feed into the warehouse. Rows that fail validation are quarantined."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bursar.operators import feed, loading
from bursar.operators.activity import customer_activity_report
from bursar.operators.period_end import build_closing_summary
from bursar.operators.quality import union_findings
from bursar.operators.risk import fraud_risk_report, build_shared_ledger
from bursar.sources.extracts import (
    fingerprint_extracts,
    read_tables_by_name,
    read_table,
    read_tables,
)
from bursar.sources.live_tables import LEDGER
from bursar.sources.parallel import run_in_parallel
from bursar.sources.schemas import BANK_TABLES, CLAIM_TABLES, TABLES
from bursar.sources.scratch import materialize, scratch_scope
from bursar.sources.warehouse import Run, Warehouse

FEED_OUTCOMES = "transaction_feed_outcomes"
FEED_QUARANTINE = "transaction_feed_quarantine"

# The first day after the months that the current feed covers.
PERIOD_END = date(2024, 9, 1)


def bank_tables_load(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load the six bank tables, enforcing primary key, foreign key and length constraints. Empty strings become null."""
    return _load_bank_tables(Warehouse(spark, warehouse), data_dir, BANK_TABLES)


def claim_tables_load(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Load policies, claims, payments and fraud cases, enforcing primary key, foreign key and length constraints."""
    return _load_tables(
        Warehouse(spark, warehouse), "claim_load", data_dir, CLAIM_TABLES, lambda df: df
    )


def transaction_feed_load(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Append valid feed messages to the stored ledger, and return the load outcome of every message.

    Outcomes are persisted, so messages processed by an earlier run are skipped.
    """
    messages, tx, customers = read_tables(
        spark, data_dir, "transaction_feed", "bank_transactions", "bank_customers"
    )
    store = Warehouse(spark, warehouse)
    if LEDGER.name not in store.tables:
        store.publish(LEDGER.name, tx)
    _post_feed(store, messages, customers)
    return store.read(FEED_OUTCOMES).join(
        messages.select("message_id").distinct(), "message_id", "left_semi"
    )


@scratch_scope()
def bank_period_close(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    warehouse: str | None = None,
) -> DataFrame:
    """Close a period: load customers and the ledger, post the feed, and publish the activity and fraud risk reports.

    Both reports use the same ledger snapshot. Each stage publishes atomically, and a rerun skips completed
    work. Returns each stored customer's transaction counts and the key metrics from both reports.
    """
    store = Warehouse(spark, warehouse)
    _load_bank_tables(store, data_dir, ("bank_customers", LEDGER.name))
    customers = store.read("bank_customers")
    _post_feed(store, read_table(spark, data_dir, "transaction_feed"), customers)
    ledger = build_shared_ledger(store.read(LEDGER.name))
    loaded_outcomes = store.read(FEED_OUTCOMES).filter(feed.is_loaded())
    with store.run() as run:
        activity_report, risk_report = run_in_parallel(
            spark,
            lambda: run.replace(
                "customer_activity_report",
                customer_activity_report(customers, ledger, as_of),
            ),
            lambda: run.replace(
                "fraud_risk_report", fraud_risk_report(customers, ledger, as_of)
            ),
        )
        return run.replace(
            "period_close",
            build_closing_summary(
                ledger, loaded_outcomes, activity_report, risk_report
            ),
        )


@scratch_scope()
def _post_feed(store: Warehouse, messages: DataFrame, customers: DataFrame) -> None:
    prior_outcomes = store.read_or_empty(FEED_OUTCOMES, "message_id bigint")
    new_messages = materialize(
        loading.filter_new_rows(messages.distinct(), prior_outcomes, ["message_id"])
    )
    outcomes = materialize(
        feed.with_load_outcomes(
            new_messages, customers, LEDGER.near(store, new_messages)
        )
    )
    new_tx = feed.parse_messages(outcomes.filter(feed.is_loaded()))
    with store.run() as run:
        run_in_parallel(
            store.spark,
            # Existing rows only need rewriting if the ingest stream has partitioned the ledger.
            lambda: (
                LEDGER.update(run, new_tx)
                if store.partitioning(LEDGER.name)
                else run.append(LEDGER.name, new_tx)
            ),
            lambda: run.append(FEED_QUARANTINE, outcomes.filter(~feed.is_loaded())),
            lambda: run.append(FEED_OUTCOMES, feed.build_outcome_report(outcomes)),
        )


def _load_bank_tables(
    store: Warehouse, data_dir: str, names: Sequence[str]
) -> DataFrame:
    # A reloaded ledger may be missing rows that the feed added earlier, so the feed must be reprocessed.
    return _load_tables(
        store,
        "bank_load",
        data_dir,
        names,
        loading.blank_text_to_null,
        (FEED_OUTCOMES, FEED_QUARANTINE),
    )


def _load_tables(
    store: Warehouse,
    job: str,
    data_dir: str,
    names: Sequence[str],
    clean: Callable[[DataFrame], DataFrame],
    stale_tables: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the stored tables with one batch of extracts and return row counts. `names` must list parents first.

    An interrupted load is resumed. A batch whose fingerprint matches the most recent load is skipped,
    so a rerun cannot undo later writes by other jobs. Any other batch is loaded, even an older one,
    and loading it truncates `stale_tables`.
    """
    fingerprint = fingerprint_extracts(store.spark, data_dir, names)
    if store.last_step(job) != fingerprint:
        extracts = {
            name: clean(df)
            for name, df in read_tables_by_name(store.spark, data_dir, names).items()
        }
        loading.require_unique_keys(extracts)
        with store.run(job, fingerprint) as run:
            run.replace(f"{job}_report", _load_with_children(run, names[0], extracts))
            for table in set(stale_tables).intersection(store.tables):
                run.replace(table, store.read(table).limit(0))
    return store.read(f"{job}_report")


def _load_with_children(
    run: Run, name: str, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Write a table and its quarantine table, recursively load its child tables, and return the combined load report."""
    spark = run.warehouse.spark
    table = TABLES[name]
    df = extracts[name]
    with scratch_scope():
        missing_keys = None
        if table.parent:
            missing_keys = materialize(
                loading.find_missing_parent_keys(
                    df, table, run.written(table.parent.table)
                )
            )
        accepted, rejected = loading.split_rejects(df, table, missing_keys)
        write_results = run_in_parallel(
            spark,
            lambda: run.replace_counted(name, accepted),
            lambda: run.replace(f"{name}_quarantine", rejected),
        )
    children = [
        child
        for child in extracts
        if TABLES[child].parent and TABLES[child].parent.table == name
    ]
    child_reports = run_in_parallel(
        spark,
        *[partial(_load_with_children, run, child, extracts) for child in children],
    )
    return union_findings(
        [loading.build_load_report(name, *write_results), *child_reports]
    )
