"""Event-time operators: message burst detection and request-to-payment matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.functions.dates import epoch_micros
from bursar.functions.nulls import count_or_zero, empty_to_null
from bursar.operators.flows import filter_non_null_customer
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join
from bursar.scale.running import with_running_aggregates

BURST_GAP_MINUTES = 30

_MICROS_PER_MINUTE = 60_000_000

# Sort order for events with the same timestamp. It makes both bounds of a request's match window inclusive.
_OPENS, _PAID, _CLOSES = range(3)


def aggregate_activity_slots(
    messages: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Aggregate already deduplicated messages by customer, location and time slot.

    The slot length equals the session gap, so a session boundary never falls inside a slot, and even
    the most active customer has few slots.
    """
    slot = F.floor(
        epoch_micros(F.col("sent_at")).cast("decimal(20,0)")
        / (gap_minutes * _MICROS_PER_MINUTE)
    )
    return (
        filter_non_null_customer(messages)
        .groupBy("customer_id", "location", slot.alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("messages"),
        )
        .drop("slot")
    )


def sessionize_activity(
    intervals: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Merge activity intervals into sessions with no gap longer than `gap_minutes`.

    Accepts the output of `aggregate_activity_slots` or sessions already built from it. Returns one
    row per session and location, with the start and end times of the whole session.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("customer_id", "run")
    return (
        intervals.withColumn(
            "starts",
            F.col("first_sent") - previous_end
            > F.make_dt_interval(mins=F.lit(gap_minutes)),
        )
        .withColumn("run", F.count_if("starts").over(customer_window))
        .withColumns(
            {
                "first_sent": F.min("first_sent").over(session_window),
                "last_sent": F.max("last_sent").over(session_window),
            }
        )
        .groupBy("customer_id", "location", "first_sent", "last_sent")
        .agg(F.sum("messages").alias("messages"))
    )


def find_activity_bursts(sessions: DataFrame, min_messages: int = 3) -> DataFrame:
    """Return one row per `sessionize_activity` session with at least `min_messages`, counting non-empty locations."""
    return (
        sessions.groupBy("customer_id", "first_sent", "last_sent")
        .agg(
            F.sum("messages").alias("message_count"),
            F.count(empty_to_null(F.col("location"))).alias("location_count"),
        )
        .filter(F.col("message_count") >= min_messages)
    )


def match_payments(
    requests: DataFrame, payments: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Add the first payment date and payment count for each request's claim within `window_hours` after the request.

    Requests must already be deduplicated. Payments and window bounds are unioned into one timeline per
    claim. The count is the payments remaining at the window start minus those remaining at its end,
    which avoids a range join.
    """
    request_keys = ["claim_id", "requested_at"]
    request_times = requests.select(request_keys).dropna().distinct()
    deadline = F.col("requested_at") + F.make_dt_interval(hours=F.lit(window_hours))
    boundary_events = request_times.select(
        *request_keys,
        F.inline(
            F.array(
                _build_event(F.col("requested_at"), _OPENS),
                _build_event(deadline, _CLOSES),
            )
        ),
    )
    payment_events = (
        payments.dropna(subset="claim_id")
        .groupBy("claim_id", F.col("payment_date").alias("moment"))
        .count()
    )
    timeline = boundary_events.unionByName(
        payment_events.withColumn("kind", F.lit(_PAID)), allowMissingColumns=True
    ).withColumns(
        {
            "day": F.col("moment").cast("date"),
            "serial": epoch_micros(F.col("moment")) * 3 + F.col("kind"),
        }
    )
    event_type = F.col("kind")
    lookahead_aggregates = {
        "to_come": (F.sum, F.col("count")),
        "next_paid": (F.min, F.when(event_type == _PAID, F.col("moment"))),
    }
    matches = (
        with_running_aggregates(
            timeline,
            HotKeys(timeline, "claim_id"),
            "day",
            "serial",
            lookahead_aggregates,
            backwards=True,
        )
        .filter(event_type != _PAID)
        .groupBy(request_keys)
        .agg(
            F.min("next_paid").alias("first_payment_date"),
            F.sum(
                F.when(event_type == _OPENS, F.col("to_come")).otherwise(
                    -F.col("to_come")
                )
            ).alias("payment_count"),
        )
        .filter(F.col("payment_count") > 0)
    )
    joined = lookup_join(requests, matches, request_keys)
    return joined.select(
        *requests.columns, "first_payment_date", count_or_zero("payment_count")
    )


def _build_event(event_time: Column, event_type: int) -> Column:
    return F.struct(event_time.alias("moment"), F.lit(event_type).alias("kind"))
