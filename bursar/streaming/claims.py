"""Streaming jobs that decide claim requests and match them with payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.functions.dates import EXTRACT_TIME
from bursar.operators import claim_decisions
from bursar.operators.loading import filter_new_rows
from bursar.operators.timelines import match_payments
from bursar.plans import claim_posting
from bursar.scale.joins import filter_matching_rows
from bursar.sources.extracts import FILES_PER_BATCH, read_table, stream_table
from bursar.sources.live_tables import LiveTable, block_by_day, block_by_id
from bursar.sources.parallel import run_in_parallel
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize
from bursar.sources.warehouse import Run, Warehouse
from bursar.streaming.runner import run_stream

_REQUEST_SCHEMA = TABLES["claim_requests"].schema

OUTCOMES = LiveTable(
    "claim_request_outcomes",
    "claim_id bigint, status string, resolution_date timestamp_ntz, new_payment boolean, new_case boolean",
    block_by_id("claim_id"),
)
QUARANTINE = LiveTable(
    "claim_requests_quarantine",
    _REQUEST_SCHEMA,
    block_by_id("request_id"),
    ["request_id"],
)
RECENT_COUNTS = LiveTable(
    "claim_request_counts",
    "customer_id bigint, recent_claims bigint",
    block_by_id("customer_id"),
)

MATCHES = LiveTable(
    "request_payment_matches",
    f"{_REQUEST_SCHEMA}, first_payment_date timestamp_ntz, payment_count bigint",
    block_by_day("requested_at", days=7),
    ["request_id"],
)
SEEN_REQUESTS = LiveTable(
    "matched_requests",
    f"{_REQUEST_SCHEMA}, day date",
    block_by_day("day", days=7),
    ["request_id"],
)
SEEN_PAYMENTS = LiveTable(
    "matched_payments",
    "claim_id bigint, payment_date timestamp_ntz, day date",
    block_by_day("day", days=7),
)


def process_claim_requests_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = EXTRACT_TIME,
    wall_clock: bool = False,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Decide each claim on its first request, and post its status, payment and fraud case atomically.

    Claims are loaded and recent claims are counted per customer at stream startup. Each batch then
    reads only the partitions it needs, plus the current policies in `data_dir`. Requests for unknown
    claims are quarantined. Postings are timestamped with the fixed time `now`, or with each batch's
    processing time if `wall_clock` is set.
    """
    store = claim_posting.open_books(spark, data_dir, warehouse)
    with store.run() as setup_run:
        RECENT_COUNTS.replace(
            setup_run,
            claim_decisions.recent_claim_count(store.read("claims"), now.date()),
        )

    def process_batch(run: Run, requests: DataFrame) -> None:
        _process_claim_requests(
            run,
            requests,
            read_table(spark, data_dir, "policies"),
            datetime.now() if wall_clock else now,
        )

    run_stream(
        store,
        "claim_requests",
        stream_table(spark, data_dir, "claim_requests", files_per_batch),
        process_batch,
        every,
    )
    return OUTCOMES.read(store)


def _process_claim_requests(
    run: Run, requests: DataFrame, policies: DataFrame, now: datetime
) -> None:
    store = run.warehouse
    existing_outcomes = OUTCOMES.matching(store, requests, "claim_id")
    pending_requests = materialize(
        filter_new_rows(requests.distinct(), existing_outcomes, ["claim_id"])
    )
    claims, payments, fraud_cases = (
        table.matching(store, pending_requests, "claim_id")
        for table in claim_posting.POSTING_TABLES
    )
    claims = materialize(claims)
    enriched_claims = claim_decisions.with_policy_and_count(
        claims,
        filter_matching_rows(policies, claims, ["policy_id"]),
        RECENT_COUNTS.matching(store, claims, "customer_id"),
    )
    decided_claims = claim_decisions.with_unposted_flags(
        claim_decisions.apply_decision_rules(enriched_claims, now),
        payments,
        fraud_cases,
    )
    decisions = run.replace("claim_request_decisions", decided_claims)
    run_in_parallel(
        store.spark,
        lambda: claim_posting.post_decisions(run, decisions),
        lambda: OUTCOMES.update(run, decisions),
        lambda: QUARANTINE.update(
            run, materialize(filter_new_rows(pending_requests, decisions, ["claim_id"]))
        ),
    )


def stream_request_payment_match(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain `request_payment_matches`: every request with the payments that followed within a day.

    A stream-stream join would need a watermark to emit unmatched requests, and would drop late rows.
    """
    requests = stream_table(spark, data_dir, "claim_requests", files_per_batch)
    payments = (
        stream_table(spark, data_dir, "payments", files_per_batch)
        .select("claim_id", "payment_date")
        .dropna()
    )
    store = Warehouse(spark, warehouse)
    events = requests.unionByName(payments, allowMissingColumns=True)
    run_stream(store, "request_payment_match", events, _update_payment_matches, every)
    return MATCHES.read(store)


def _update_payment_matches(run: Run, events: DataFrame) -> None:
    """Match new requests to payments, and rematch stored requests that a new payment may affect.

    A payment can only match requests from the same or the previous day, so the join is limited to
    those days, even for a claim with a long history.
    """
    store = run.warehouse
    join_keys = ("day", "claim_id")
    dated_events = events.withColumn(
        "day", F.coalesce("requested_at", "payment_date").cast("date")
    )
    new_requests = dated_events.filter(F.col("request_id").isNotNull()).drop(
        "payment_date"
    )
    new_payments = dated_events.filter(F.col("request_id").isNull()).drop(
        "request_id", "requested_at"
    )

    affected_requests = SEEN_REQUESTS.matching(
        store, _with_neighbouring_day(new_payments, -1), *join_keys
    )
    requests = materialize(affected_requests.unionByName(new_requests).distinct())
    payments = SEEN_PAYMENTS.matching(
        store, _with_neighbouring_day(requests, 1), *join_keys
    ).unionByName(new_payments)
    run_in_parallel(
        store.spark,
        lambda: MATCHES.update(
            run, materialize(match_payments(requests.drop("day"), payments))
        ),
        lambda: SEEN_REQUESTS.update(run, requests),
        lambda: SEEN_PAYMENTS.update(run, new_payments),
    )


def _with_neighbouring_day(rows: DataFrame, offset: int) -> DataFrame:
    return rows.withColumn("day", F.explode(F.array("day", F.date_add("day", offset))))
