"""Unsupervised outlier scores for transactions, relative to each customer's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.money import DEPOSIT, is_transaction_type, log_magnitude
from bursar.functions.nulls import is_true
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import lookup_join

# Pseudo-count of transactions that shrinks each customer's statistics towards the ledger-wide prior.
_PRIOR_TRANSACTIONS = 2
# Log amounts are assumed to follow a Student's t-distribution, whose heavy tails keep the score components comparable.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.05
# Prior probability of a location: the home country, any one other country, and when the home country is unknown.
_AT_HOME = 0.95
_AT_ONE_OTHER_PLACE = 0.01
_WITHOUT_A_HOME = 0.5


def transaction_outlier_scores(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Score how unusual each transaction's amount, location and timing are for its customer.

    Each component is on a negative log probability scale: 0 is typical or unknown, and each increase
    of 2.3 is ten times rarer. A transaction is compared with its customer's leave-one-out statistics,
    smoothed towards the ledger-wide prior so that short histories still give stable scores.
    `outlier_score` is the sum of the components, and `main_reason` names the largest.
    """
    log_amount = log_magnitude("amount")
    day = F.col("transaction_date")
    ledger_mean, ledger_variance = tx.agg(
        F.avg(log_amount), F.var_pop(log_amount)
    ).first()
    customer_aggregates = {
        "located": F.count("location"),
        "dated": F.count(day),
        "on_weekends": F.count_if(_is_weekend()),
        "first_day": F.min(day),
        "last_day": F.max(day),
    }
    for direction, condition in (("in", _is_deposit()), ("out", ~_is_deposit())):
        value = F.when(condition, F.col("size"))
        customer_aggregates |= {
            f"count_{direction}": F.count(value),
            f"sum_{direction}": F.sum(value),
        }
        customer_aggregates[f"squares_{direction}"] = F.sum(value * value)
    aggregates_by_level = {
        "customer_id": customer_aggregates,
        "location": {"here": F.count("location")},
        "transaction_date": {"here_today": F.count(day)},
    }
    hot_keys = HotKeys(tx, *aggregates_by_level)
    enriched_tx = with_group_totals(
        tx.drop("destination_customer").withColumn("size", log_amount),
        hot_keys,
        aggregates_by_level,
    )
    components = {
        "amount": _amount_surprisal(
            round(ledger_mean or 0.0, 6), round(ledger_variance or 0.0, 6)
        ),
        "place": _location_surprisal(),
        "timing": _timing_surprisal(),
    }
    scored_tx = lookup_join(
        enriched_tx,
        customers.select("customer_id", "country"),
        ["customer_id"],
        hot=hot_keys.first(1),
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        *[
            F.round(_clip_at_zero(component), 4).alias(f"{name}_score")
            for name, component in components.items()
        ],
    )
    scores = {name: F.col(f"{name}_score") for name in components}
    top_component = F.greatest(
        *[
            F.struct(score.alias("score"), F.lit(name).alias("name"))
            for name, score in scores.items()
        ]
    )
    return scored_tx.withColumns(
        {
            "outlier_score": F.round(sum(scores.values()), 4),
            "main_reason": F.when(top_component["score"] > 0, top_component["name"]),
        }
    )


def _amount_surprisal(ledger_mean: float, ledger_variance: float) -> Column:
    """Score the deviation from the customer's other amounts in the same direction (inflow or outflow)."""

    def leave_one_out(statistic: str, row_value: Column | int) -> Column:
        return _leave_one_out_total(
            F.when(_is_deposit(), F.col(f"{statistic}_in")).otherwise(
                F.col(f"{statistic}_out")
            ),
            row_value,
        )

    log_amount = F.col("size")
    count = leave_one_out("count", 1)
    mean = _smoothed_mean(leave_one_out("sum", log_amount), count, ledger_mean)
    mean_square = _smoothed_mean(
        leave_one_out("squares", log_amount * log_amount),
        count,
        ledger_variance + ledger_mean**2,
    )
    squared_z_score = (
        (log_amount - mean)
        * (log_amount - mean)
        / F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
    )
    return F.log1p(squared_z_score / _DEGREES_OF_FREEDOM) * (
        (_DEGREES_OF_FREEDOM + 1) / 2
    )


def _location_surprisal() -> Column:
    """Score how rarely the customer transacts at this location."""
    is_domestic = F.col("location") == F.col("country")
    prior = (
        F.when(is_domestic, _AT_HOME)
        .when(~is_domestic, _AT_ONE_OTHER_PLACE)
        .otherwise(_WITHOUT_A_HOME)
    )
    probability = _smoothed_mean(
        _leave_one_out_total(F.col("here")),
        _leave_one_out_total(F.col("located")),
        prior,
    )
    return F.when(F.col("location").isNotNull(), -F.log(probability))


def _timing_surprisal() -> Column:
    """Score how rare the day type (weekday or weekend) is for the customer, plus any spike over their daily rate."""
    dated_count = F.col("dated")
    weekend_count = F.col("on_weekends")
    prior = F.when(_is_weekend(), 2 / 7).otherwise(5 / 7)
    day_type_count = F.when(_is_weekend(), weekend_count).otherwise(
        dated_count - weekend_count
    )
    lift = (
        _smoothed_mean(
            _leave_one_out_total(day_type_count),
            _leave_one_out_total(dated_count),
            prior,
        )
        / prior
    )
    daily_rate = (dated_count - F.col("here_today")) / (
        F.datediff("last_day", "first_day") + 1
    )
    surprisal = _clip_at_zero(-F.log(lift)) + _clip_at_zero(
        F.log(F.col("here_today") / (1 + daily_rate * lift))
    )
    return F.when(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull(),
        surprisal,
    )


def _leave_one_out_total(group_total: Column, row_value: Column | int = 1) -> Column:
    """Exclude the current row from a group total. Rows with a null `customer_id` are unrelated, so they get 0."""
    return F.when(F.col("customer_id").isNotNull(), group_total - row_value).otherwise(
        0
    )


def _smoothed_mean(
    observed_sum: Column, observed_count: Column, prior: Column | float
) -> Column:
    return (observed_sum + prior * _PRIOR_TRANSACTIONS) / (
        observed_count + _PRIOR_TRANSACTIONS
    )


def _clip_at_zero(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _is_deposit() -> Column:
    return is_true(is_transaction_type(DEPOSIT))


def _is_weekend() -> Column:
    return F.weekday("transaction_date") >= 5
