"""Customer risk levels: the two fraud reports, the review queue, risk history and rule version comparison."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    LOW_RISK,
    STATISTICS_MONTHS,
    risk_level,
    risk_level_lifetime,
    risk_sort_key,
)
from bursar.functions.dates import (
    explode_months,
    is_in_lookback,
    filter_to_lookback,
    month_start,
    shift_months,
)
from bursar.functions.money import WITHDRAWAL, is_transaction_type, signed_amount, total
from bursar.functions.nulls import count_or_zero
from bursar.operators.amounts import (
    CUSTOMER_TYPE_KEYS,
    filter_cash_movements,
    customer_stats,
    has_skewed_amounts,
    is_cash_movement,
    transaction_stats_lifetime,
    amount_stats_by_type,
)
from bursar.operators.balances import (
    is_on_last_day,
    ledger_end_aggregates,
    with_latest_balance,
)
from bursar.operators.flows import (
    CUSTOMER_DAY_KEY,
    SharedLedger,
    filter_non_null_customer,
)
from bursar.operators.signals import (
    FRAUD_COUNTS,
    build_fraud_count_aggregates,
    fraud_signal_counts,
    find_hot_activity_keys,
    with_signals,
)
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join, sized_join
from bursar.scale.medians import (
    compute_medians,
    aggregate_median_rows,
    compute_trailing_medians,
    mark_median_rows,
)
from bursar.scale.running import with_row_number
from bursar.sources.scratch import materialize

_REPORT_COLUMNS = (
    "customer_id",
    "full_name",
    "account_type",
    "country",
    "is_vip",
    "avg_deposit",
    "median_deposit",
    "avg_withdrawal",
    "median_withdrawal",
    "latest_balance",
    *FRAUD_COUNTS,
    "risk_level",
)


def build_shared_ledger(tx: DataFrame) -> SharedLedger:
    """Detect the ledger's hot keys and materialize hot customers' rows once, for reuse across reports."""
    tx = filter_non_null_customer(tx)
    hot_keys = find_hot_activity_keys(tx)
    hot_customers = hot_keys.first(1)
    hot_tx = tx.filter(hot_customers.test)
    return SharedLedger(tx, hot_keys, materialize(hot_tx) if hot_customers else hot_tx)


def fraud_risk_report(
    customers: DataFrame,
    tx: DataFrame | SharedLedger,
    as_of: date,
    closing_only: bool = False,
    withdrawals_only: bool = False,
    by_severity: bool = False,
) -> DataFrame:
    """Build a sorted report of six-month amount statistics, latest balances, lifetime fraud counts and risk level.

    Returns one row per transaction on each customer's last active date, or one row per customer
    with `closing_only`. The counts are null for customers without transactions. `withdrawals_only`
    restricts the cross-country check to withdrawals.
    """
    ledger = tx if isinstance(tx, SharedLedger) else build_shared_ledger(tx)
    hot_keys = ledger.hot
    relevant_tx, amount_stats = _condense_ledger(ledger, as_of, withdrawals_only)
    fraud_counts = relevant_tx.groupBy("customer_id").agg(
        F.max("last_date").alias("last_date"), *build_fraud_count_aggregates()
    )
    customer_risk = (
        customers.join(customer_stats(amount_stats), "customer_id", "left")
        .join(fraud_counts, "customer_id", "left")
        .withColumn("risk_level", risk_level(F.col("skewed_withdrawals")))
    )
    # Add a null-balance placeholder row per customer, which is kept only if their last_date is null.
    balance_rows = (
        with_latest_balance(
            relevant_tx.filter(is_on_last_day()), hot_keys.first(2), closing_only
        )
        .select("transaction_id", *CUSTOMER_DAY_KEY, "latest_balance")
        .unionByName(customers.select("customer_id"), allowMissingColumns=True)
    )
    matches_last_date = F.col("transaction_date").eqNullSafe(F.col("last_date"))
    report = lookup_join(
        balance_rows, customer_risk, ["customer_id"], "inner", hot_keys.first(1)
    ).filter(matches_last_date)
    return order_risk_report(report.select(*_REPORT_COLUMNS), by_severity)


def _condense_ledger(
    ledger: SharedLedger, as_of: date, withdrawals_only: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the transactions needed for fraud counts and latest balances, and recent `amount_stats_by_type`.

    For non-hot customers, a single shuffle produces both. Hot customers' rows are processed separately.
    """
    tx, hot_keys, hot_tx = ledger
    hot_customers = hot_keys.first(1)
    is_recent_cash = is_in_lookback(as_of, STATISTICS_MONTHS) & is_cash_movement()
    is_relevant = (
        F.greatest(*FRAUD_COUNTS.values())
        | is_on_last_day()
        | F.col("last_date").isNull()
    )

    def add_signals(df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        tx_with_signals = with_signals(
            df,
            withdrawals_only,
            hot=subset_hot_keys,
            customer_totals=ledger_end_aggregates(),
        )
        return tx_with_signals.drop(
            "location", "destination_customer", "on_large_flow_day"
        )

    cold_tx = mark_median_rows(
        add_signals(tx.filter(~hot_customers.test), hot_keys.cold()).filter(
            is_relevant | is_recent_cash
        ),
        CUSTOMER_TYPE_KEYS,
        is_recent_cash,
    )
    relevant_tx = materialize(cold_tx.filter(is_relevant | F.col("middle").isNotNull()))
    amount_stats = aggregate_median_rows(relevant_tx, CUSTOMER_TYPE_KEYS)
    if not hot_customers:
        return relevant_tx, amount_stats
    relevant_tx = relevant_tx.drop("middle").unionByName(
        materialize(add_signals(hot_tx, hot_keys).filter(is_relevant))
    )
    return relevant_tx, amount_stats.unionByName(
        amount_stats_by_type(hot_tx.filter(is_recent_cash), hot_customers)
    )


def order_risk_report(report: DataFrame, by_severity: bool = False) -> DataFrame:
    """Sort by risk level, duplicate count and VIP flag, each descending with nulls first.

    Risk levels sort lexicographically, which puts Moderate first and High last; `by_severity` puts High
    first. Most customers tie on all three keys, so tiebreakers keep them from being sorted in one task.
    """
    risk_order = (
        risk_sort_key(F.col("risk_level"))
        if by_severity
        else F.desc_nulls_first("risk_level")
    )
    secondary_order = map(F.desc_nulls_first, ("duplicate_transactions", "is_vip"))
    return report.orderBy(risk_order, *secondary_order, "customer_id", "latest_balance")


def build_lifetime_fraud_risk_report(customers: DataFrame, tx: DataFrame) -> DataFrame:
    """Build the lifetime fraud report, one row per customer, using the narrower risk rule.

    Here `cross_country_withdrawals` keeps its published name but counts the transactions on
    large-flow days. Counts are 0 for customers without transactions.
    """
    tx = filter_non_null_customer(tx)
    hot_keys = find_hot_activity_keys(tx)
    lifetime_totals = (
        with_signals(tx, hot=hot_keys)
        .withColumn("is_cross_country", F.col("on_large_flow_day"))
        .groupBy("customer_id")
        .agg(
            total(signed_amount()).alias("latest_balance"),
            *build_fraud_count_aggregates(),
        )
    )
    return (
        customers.join(
            transaction_stats_lifetime(tx, hot_keys.first(1)), "customer_id", "left"
        )
        .join(lifetime_totals, "customer_id", "left")
        .fillna(0, list(FRAUD_COUNTS))
        .withColumn("risk_level", risk_level_lifetime(F.col("skewed_withdrawals")))
        .select(*_REPORT_COLUMNS)
    )


def fraud_review_queue(customers: DataFrame, tx: DataFrame, as_of: date) -> DataFrame:
    """Rank high- and moderate-risk customers by priority, restricting the cross-country check to withdrawals."""
    hot_keys = find_hot_activity_keys(filter_non_null_customer(tx))
    recent_skew = _flag_withdrawal_skew(
        filter_to_lookback(tx, as_of, STATISTICS_MONTHS), "skewed", hot_keys
    )
    risky_customers = materialize(
        customers.join(
            fraud_signal_counts(tx, withdrawals_only=True, hot=hot_keys), "customer_id"
        )
        .join(recent_skew, "customer_id", "left")
        .select(
            "customer_id",
            "is_vip",
            risk_level(F.col("skewed")).alias("risk_level"),
            *FRAUD_COUNTS,
        )
        .filter(F.col("risk_level") != LOW_RISK)
    )
    vip_first = F.when(F.col("is_vip"), 0).when(~F.col("is_vip"), 1).otherwise(2)
    priority_order = [
        risk_sort_key(F.col("risk_level")),
        -F.col("duplicate_transactions"),
        vip_first,
    ]
    queue = with_row_number(
        risky_customers, "queue_position", "customer_id", priority_order
    )
    return queue.select("customer_id", "queue_position", "risk_level", *FRAUD_COUNTS)


def risk_level_history(
    customers: DataFrame, tx: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each customer's risk level at each month start from `first_month` through `last_month`.

    Each snapshot uses only the transactions dated before it. Signals never span days, so they are
    computed once and counted towards all later snapshots.
    """
    prior_tx = filter_non_null_customer(tx).filter(
        F.col("transaction_date") < last_month
    )
    hot_keys = find_hot_activity_keys(prior_tx)
    first_effective_month = F.greatest(
        F.add_months(month_start("transaction_date"), 1), F.lit(first_month)
    )
    fraud_counts = (
        with_signals(prior_tx, hot=hot_keys)
        .filter(F.greatest(*FRAUD_COUNTS.values()))
        .withColumn("month_start", explode_months(first_effective_month, last_month))
        .groupBy("customer_id", "month_start")
        .agg(*build_fraud_count_aggregates())
    )
    withdrawals = (
        _filter_withdrawals(prior_tx)
        .filter(
            F.col("transaction_date") >= shift_months(first_month, -STATISTICS_MONTHS)
        )
        .withColumn("month_start", month_start("transaction_date"))
    )
    withdrawal_stats = compute_trailing_medians(
        withdrawals, ["customer_id"], hot_keys.first(1), STATISTICS_MONTHS
    )
    skew_flags = withdrawal_stats.filter(has_skewed_amounts()).select(
        "customer_id", "month_start", F.lit(True).alias("skewed")
    )
    history = customers.select(
        "customer_id", explode_months(first_month, last_month).alias("month_start")
    )
    row_count = history.count()
    for metrics in (fraud_counts, skew_flags):
        history = sized_join(
            history, metrics, ["customer_id", "month_start"], "left", row_count
        )
    return history.select(
        "customer_id",
        F.col("month_start").alias("as_of"),
        *map(count_or_zero, FRAUD_COUNTS),
        risk_level(F.col("skewed")).alias("risk_level"),
    )


def risk_version_comparison(
    customers: DataFrame, tx: DataFrame, as_of: date
) -> DataFrame:
    """Count customers for each combination of risk levels in the lifetime and current fraud reports."""
    hot_keys = find_hot_activity_keys(filter_non_null_customer(tx))
    return (
        customers.join(fraud_signal_counts(tx, hot=hot_keys), "customer_id", "left")
        .join(_flag_withdrawal_skew(tx, "ever_skewed", hot_keys), "customer_id", "left")
        .join(
            _flag_withdrawal_skew(
                filter_to_lookback(tx, as_of, STATISTICS_MONTHS),
                "lately_skewed",
                hot_keys,
            ),
            "customer_id",
            "left",
        )
        .groupBy(
            risk_level_lifetime(F.col("ever_skewed")).alias("lifetime_level"),
            risk_level(F.col("lately_skewed")).alias("current_level"),
        )
        .agg(F.count("*").alias("customer_count"))
    )


def _filter_withdrawals(tx: DataFrame) -> DataFrame:
    return filter_cash_movements(tx).filter(is_transaction_type(WITHDRAWAL))


def _flag_withdrawal_skew(
    tx: DataFrame, output_col: str, hot_keys: HotKeys
) -> DataFrame:
    withdrawal_stats = compute_medians(
        _filter_withdrawals(tx), ["customer_id"], hot_keys.first(1)
    )
    return withdrawal_stats.select(
        "customer_id", has_skewed_amounts().alias(output_col)
    )
