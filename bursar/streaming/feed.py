"""Streaming jobs over the raw transaction feed: ingestion, amount alerts and burst detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.bank_rules import STATISTICS_MONTHS
from bursar.functions.dates import EXTRACT_DATE, filter_to_lookback
from bursar.functions.parsing import parse_amount
from bursar.operators import feed
from bursar.operators.amounts import (
    CUSTOMER_TYPE_KEYS,
    filter_cash_movements,
    is_anomalous,
    amount_stats_by_type,
)
from bursar.operators.flows import filter_non_null_customer
from bursar.operators.loading import filter_new_rows
from bursar.operators.timelines import (
    BURST_GAP_MINUTES,
    find_activity_bursts,
    sessionize_activity,
    aggregate_activity_slots,
)
from bursar.scale.joins import lookup_join
from bursar.sources.extracts import FILES_PER_BATCH, read_table, stream_table
from bursar.sources.live_tables import LEDGER, LiveTable, block_by_day, block_by_id
from bursar.sources.parallel import run_in_parallel
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize, scratch_scope
from bursar.sources.warehouse import Run, Warehouse
from bursar.streaming.runner import run_stream

_MESSAGE_ID_BLOCK = block_by_id("message_id", bits=20)

# The source message id of each ledger row ingested from the stream.
ORIGINS = LiveTable(
    "ledger_ingest_origins",
    "transaction_id bigint, origin bigint",
    LEDGER.block,
    LEDGER.key,
)
QUARANTINE = LiveTable(
    "ledger_ingest_quarantine",
    f"{TABLES['transaction_feed'].schema}, fault string",
    _MESSAGE_ID_BLOCK,
    ["message_id"],
)
ALERTS = LiveTable(
    "amount_alerts",
    "message_id bigint, transaction_id bigint, customer_id bigint, transaction_type string, amount decimal(12,2),"
    " median_amount double",
    _MESSAGE_ID_BLOCK,
    ["message_id"],
)

# A session's block is its start day. The few sessions that extend past the next day share the null block.
_SESSION_DAY_BLOCK = f"CASE WHEN {block_by_day('last_sent')} <= {block_by_day('first_sent')} + 1 THEN {block_by_day('first_sent')} END"
_SESSION_SCHEMA = (
    "customer_id bigint, first_sent timestamp_ntz, last_sent timestamp_ntz"
)
_SESSION_KEY = ["customer_id", "first_sent"]
COUNTED_MESSAGES = LiveTable("burst_messages", "message_id bigint", _MESSAGE_ID_BLOCK)
ACTIVITY_SESSIONS = LiveTable(
    "burst_runs",
    f"{_SESSION_SCHEMA}, location string, messages bigint",
    _SESSION_DAY_BLOCK,
    _SESSION_KEY,
)
BURSTS = LiveTable(
    "activity_bursts",
    f"{_SESSION_SCHEMA}, message_count bigint, location_count bigint",
    _SESSION_DAY_BLOCK,
    _SESSION_KEY,
)


def stream_ledger_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert valid feed messages into the stored ledger, and return the rows ingested from the feed.

    Messages are deduplicated by transaction, keeping the smallest message id, so a late message can
    overwrite a row from the feed. Ledger rows from other sources are never overwritten.
    """
    store = Warehouse(spark, warehouse)
    LEDGER.seed(store, read_table(spark, data_dir, "bank_transactions"))

    def process_batch(run: Run, messages: DataFrame) -> None:
        _ingest_messages(
            run,
            materialize(messages.distinct()),
            read_table(spark, data_dir, "bank_customers"),
        )

    messages = stream_table(spark, data_dir, "transaction_feed", files_per_batch)
    run_stream(store, "ledger_ingest", messages, process_batch, every)
    return LEDGER.read(store).join(ORIGINS.read(store), "transaction_id", "left_semi")


def _ingest_messages(run: Run, messages: DataFrame, customers: DataFrame) -> None:
    """Validate deduplicated messages, and upsert valid ones that are new or have a smaller id than the stored message."""
    store = run.warehouse
    origins = ORIGINS.matching(store, messages, "transaction_id")
    non_feed_transactions = LEDGER.near(store, messages).join(
        origins, "transaction_id", "left_anti"
    )
    validated_messages = materialize(
        feed.with_validation_errors(messages, customers, non_feed_transactions)
    )
    is_valid = F.col("fault").isNull()
    upserts = materialize(
        feed.deduplicate_transactions(
            feed.parse_messages(validated_messages.filter(is_valid))
        )
        .join(origins, "transaction_id", "left")
        .filter(F.col("origin").isNull() | (F.col("message_id") < F.col("origin")))
    )
    run_in_parallel(
        store.spark,
        lambda: LEDGER.update(run, upserts),
        lambda: ORIGINS.update(run, upserts.withColumn("origin", F.col("message_id"))),
        lambda: QUARANTINE.update(run, validated_messages.filter(~is_valid)),
    )


@scratch_scope()
def stream_amount_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXTRACT_DATE,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `amount_alerts`: one alert per message whose amount is far above the customer's six-month median.

    The medians are stored once per `as_of`, so a restarted job uses the same baseline.
    """
    store = Warehouse(spark, warehouse)
    schema = "customer_id bigint, transaction_type string, median decimal(13,3)"
    baseline = LiveTable(
        f"amount_baseline_{as_of:%Y%m%d}", schema, block_by_id("customer_id")
    )
    if baseline.name not in store.tables:
        recent_transactions = filter_to_lookback(
            read_table(spark, data_dir, "bank_transactions"), as_of, STATISTICS_MONTHS
        )
        baseline.seed(store, amount_stats_by_type(recent_transactions))
    messages = stream_table(
        spark, data_dir, "transaction_feed", files_per_batch
    ).select(
        "message_id",
        "transaction_id",
        *CUSTOMER_TYPE_KEYS,
        parse_amount(F.col("amount")).alias("amount"),
    )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        alerts = lookup_join(
            batch_df.distinct(),
            baseline.near(store, batch_df),
            CUSTOMER_TYPE_KEYS,
            "inner",
        ).filter(is_anomalous())
        ALERTS.update(
            run, materialize(alerts.withColumnRenamed("median", "median_amount"))
        )

    run_stream(
        store, "amount_alerts", filter_cash_movements(messages), process_batch, every
    )
    return ALERTS.read(store)


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `activity_bursts`: each customer's message bursts, with the number of countries in each."""
    messages = filter_non_null_customer(
        stream_table(spark, data_dir, "transaction_feed", files_per_batch)
    )
    events = messages.select("message_id", "customer_id", "sent_at", "location")
    store = Warehouse(spark, warehouse)
    run_stream(store, "activity_bursts", events, _update_bursts, every)
    return BURSTS.read(store)


def _update_bursts(run: Run, messages: DataFrame) -> None:
    """Merge new messages into their customers' stored sessions from the surrounding days.

    A late message can move a session's start earlier or merge two sessions, so all sessions read are replaced.
    """
    store = run.warehouse
    processed_ids = COUNTED_MESSAGES.matching(store, messages, "message_id")
    new_messages = materialize(
        filter_new_rows(messages.distinct(), processed_ids, ["message_id"])
    )
    slots = materialize(aggregate_activity_slots(new_messages))
    nearby_sessions = materialize(_read_nearby_sessions(store, slots))
    sessions = materialize(sessionize_activity(nearby_sessions.unionByName(slots)))
    run_in_parallel(
        store.spark,
        lambda: COUNTED_MESSAGES.update(run, new_messages),
        lambda: ACTIVITY_SESSIONS.update(run, sessions, removed=nearby_sessions),
        lambda: BURSTS.update(
            run, materialize(find_activity_bursts(sessions)), removed=nearby_sessions
        ),
    )


def _read_nearby_sessions(store: Warehouse, slots: DataFrame) -> DataFrame:
    """Read stored sessions for the customers in `slots`, from the day blocks whose sessions could merge with a slot."""
    gap = F.make_dt_interval(mins=F.lit(BURST_GAP_MINUTES))
    earliest = (F.col("first_sent") - gap).cast("date")
    latest = (F.col("last_sent") + gap).cast("date")
    day = F.explode(F.array(F.date_sub(earliest, 1), earliest, latest, F.lit(None)))
    lookup_keys = slots.select("customer_id", day.alias("first_sent")).withColumn(
        "last_sent", F.col("first_sent")
    )
    return ACTIVITY_SESSIONS.matching(store, lookup_keys, "customer_id")
