"""Context for analyst flags and reports, and backtesting of the fraud rules against those flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.dates import explode_days
from bursar.functions.money import (
    DEPOSIT,
    TRANSFER,
    WITHDRAWAL,
    amount_for_type,
    coalesce_total,
    total,
)
from bursar.functions.nulls import count_or_zero
from bursar.operators.balances import select_postings
from bursar.operators.claim_decisions import with_has_entry_flag
from bursar.operators.flows import (
    CUSTOMER_DAY_KEY,
    filter_dated_transactions,
    filter_non_null_customer,
)
from bursar.operators.signals import has_any_signal, with_signals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, prefilter_by_keys, sized_join
from bursar.scale.running import with_running_aggregates


def count_flags_per_transaction(flags: DataFrame) -> DataFrame:
    """Count how many times each transaction was flagged."""
    return flags.groupBy("transaction_id").agg(F.count("*").alias("flag_count"))


def with_flagged(tx: DataFrame, flags: DataFrame, row_count: int = 0) -> DataFrame:
    """Add `flagged`, true if the transaction has at least one analyst flag. `row_count`, if known, sizes the join."""
    joined = sized_join(
        tx, count_flags_per_transaction(flags), ["transaction_id"], "left", row_count
    )
    return joined.withColumn("flagged", F.col("flag_count").isNotNull()).drop(
        "flag_count"
    )


def get_latest_scores(evaluations: DataFrame) -> DataFrame:
    """Return each customer's latest evaluation with a date and a score, breaking ties by highest `evaluator_id`."""
    latest = F.max(F.struct("evaluation_date", "evaluator_id", "score")).alias("latest")
    by_customer = (
        _filter_valid_evaluations(evaluations).groupBy("customer_id").agg(latest)
    )
    return by_customer.select("customer_id", "latest.evaluation_date", "latest.score")


def customer_risk_profile(
    customers: DataFrame,
    evaluations: DataFrame,
    reports: DataFrame,
    flags: DataFrame,
    tx: DataFrame,
    claims: DataFrame,
    cases: DataFrame,
) -> DataFrame:
    """Return one row per customer with their latest score, reports, flagged transactions, claims and fraud cases."""
    report_stats = reports.groupBy("customer_id").agg(
        F.count("*").alias("report_count"),
        F.max("report_date").alias("last_report_date"),
    )
    flag_stats = (
        tx.join(count_flags_per_transaction(flags), "transaction_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("flagged_transactions"),
            total("amount").alias("flagged_amount"),
        )
    )
    claim_stats = (
        with_has_entry_flag(claims, cases, "has_case")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if("has_case").alias("claims_with_case"),
        )
    )
    profile = customers
    for stats in (
        get_latest_scores(evaluations),
        report_stats,
        flag_stats,
        claim_stats,
    ):
        profile = profile.join(stats, "customer_id", "left")
    return profile.select(
        "customer_id",
        F.col("score").alias("latest_score"),
        count_or_zero("report_count"),
        "last_report_date",
        count_or_zero("flagged_transactions"),
        coalesce_total("flagged_amount").alias("flagged_amount"),
        count_or_zero("claim_count"),
        count_or_zero("claims_with_case"),
    )


def flagged_transaction_context(
    flags: DataFrame, tx: DataFrame, evaluations: DataFrame
) -> DataFrame:
    """Return each flagged transaction with the prior balance, days since the previous transaction and as-of score.

    Transactions and evaluations are unioned into one timeline per customer, with evaluations sorted
    first within a day, so a single chronological pass computes all three values.
    """
    postings = select_postings(filter_dated_transactions(tx))
    timeline = postings.withColumns(
        {
            "half_day": F.unix_date("transaction_date") * 2 + 1,
            "serial": F.col("transaction_id"),
        }
    ).unionByName(
        _filter_valid_evaluations(evaluations).select(
            "customer_id",
            (F.unix_date("evaluation_date") * 2).alias("half_day"),
            F.col("evaluator_id").alias("serial"),
            "score",
        ),
        allowMissingColumns=True,
    )
    running_aggs = {
        "balance": (F.sum, F.col("signed_amount")),
        "previous_date": (F.max, F.col("transaction_date")),
        "evaluation": (
            F.max,
            F.when(F.col("score").isNotNull(), F.struct("half_day", "serial", "score")),
        ),
    }
    return (
        with_running_aggregates(
            timeline,
            HotKeys(timeline, "customer_id"),
            "half_day",
            "serial",
            running_aggs,
        )
        .join(count_flags_per_transaction(flags), "transaction_id")
        .select(
            "transaction_id",
            *CUSTOMER_DAY_KEY,
            "flag_count",
            coalesce_total("balance").alias("balance_before"),
            F.datediff("transaction_date", "previous_date").alias(
                "days_since_previous"
            ),
            "evaluation.score",
        )
    )


def activity_before_reports(
    reports: DataFrame, tx: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """For each staff report, summarize the customer's activity in the `lookback_days` ending on the report date.

    Reports with the same customer and date share one summary, which is built from daily totals.
    """
    report_key = ["customer_id", "report_date"]
    tx_types = {"deposits": DEPOSIT, "withdrawals": WITHDRAWAL, "transfers": TRANSFER}
    report_dates = reports.select(report_key).dropna().distinct()
    daily_totals = (
        prefilter_by_keys(filter_dated_transactions(tx), reports, "customer_id")
        .groupBy(*CUSTOMER_DAY_KEY, "location")
        .agg(
            F.count("*").alias("rows"),
            *[
                total(amount_for_type(tx_type)).alias(name)
                for name, tx_type in tx_types.items()
            ],
        )
    )
    summaries = (
        report_dates.withColumn(
            "transaction_date",
            explode_days(
                F.date_sub("report_date", lookback_days - 1), F.col("report_date")
            ),
        )
        .join(daily_totals, CUSTOMER_DAY_KEY)
        .groupBy(report_key)
        .agg(
            F.sum("rows").alias("transaction_count"),
            *[total(name).alias(name) for name in tx_types],
            F.count_distinct("location").alias("location_count"),
        )
    )
    return lookup_join(
        reports.select("activity_id", *report_key), summaries, report_key
    ).select(
        "activity_id",
        *report_key,
        count_or_zero("transaction_count"),
        *[coalesce_total(name).alias(name) for name in tx_types],
        count_or_zero("location_count"),
    )


def fraud_rule_backtest(tx: DataFrame, flags: DataFrame) -> DataFrame:
    """Compute precision and recall against analyst flags for each signal and for the union of all four."""
    rules = {
        "duplicate": F.col("is_duplicate"),
        "cross_country": F.col("is_cross_country"),
        "self_transfer": F.col("is_self_transfer"),
        "large_flow_day": F.col("on_large_flow_day"),
        "any": has_any_signal(),
    }
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(predicate).alias("hits"),
            F.count_if(predicate & F.col("flagged")).alias("flagged_hits"),
        )
        for name, predicate in rules.items()
    ]
    return (
        with_flagged(with_signals(tx), flags)
        .agg(
            F.array(*rule_counts).alias("outcomes"),
            F.count_if("flagged").alias("all_flagged"),
        )
        .select(F.inline("outcomes"), "all_flagged")
        .withColumn("hit_precision", F.try_divide("flagged_hits", "hits"))
        .withColumn("hit_recall", F.try_divide("flagged_hits", "all_flagged"))
        .drop("all_flagged")
    )


def _filter_valid_evaluations(evaluations: DataFrame) -> DataFrame:
    return filter_non_null_customer(evaluations).filter(
        F.col("score").isNotNull() & F.col("evaluation_date").isNotNull()
    )
