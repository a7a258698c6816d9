"""Suspicious transaction scoring, trained on analyst flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.functions.bank_rules import (
    LARGE_AMOUNT_THRESHOLD,
    is_near_limit,
    is_self_transfer,
)
from bursar.functions.money import (
    DEPOSIT,
    WITHDRAWAL,
    is_transaction_type,
    log_magnitude,
)
from bursar.models.linear import as_features, clip, fit_logistic_regression
from bursar.operators.flows import filter_non_null_customer
from bursar.operators.investigation import with_flagged
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.sources.scratch import materialize


def suspicious_transaction_scores(
    tx: DataFrame, customers: DataFrame, flags: DataFrame, split_date: date
) -> DataFrame:
    """Train on the flags of transactions before `split_date`, and score the transactions on or after it.

    Features are much wider than their source columns, so they are computed after the last shuffle.
    """
    dated_tx = tx.filter(F.col("transaction_date").isNotNull())
    hot_keys = HotKeys(dated_tx, "customer_id", "transaction_type", "transaction_date")
    log_amount = log_magnitude("amount")
    aggregates_by_level = {
        "customer_id": {"homes": F.collect_list("home")},
        "transaction_type": {
            "history": F.count("amount"),
            "usual_size": F.avg(log_amount),
        },
        "transaction_date": {"same_day": F.count("*")},
    }
    projected_tx = dated_tx.withColumn("to_self", is_self_transfer()).drop(
        "destination_customer"
    )
    # Union in home countries as rows with a null date and amount, to reuse the aggregation shuffle and avoid a join.
    home_countries = filter_non_null_customer(customers).select(
        "customer_id", F.struct("country").alias("home")
    )
    combined = with_flagged(projected_tx, flags, hot_keys.row_count).unionByName(
        home_countries, allowMissingColumns=True
    )
    enriched_tx = (
        with_group_totals(combined, hot_keys, aggregates_by_level)
        .filter(F.col("home").isNull())
        .select("*", F.inline_outer("homes"))
    )

    # Rows with a null customer_id are unrelated, so customer history features do not apply to them.
    has_customer = F.col("customer_id").isNotNull()
    log_deviation = F.when(has_customer, log_amount - F.col("usual_size"))
    features = {
        "amount_size": clip(log_amount, 2, 10) - 6,
        "above_usual": clip(log_deviation, -3, 3),
        "far_above_usual": clip(log_deviation - 1.5, 0, 2),
        "near_limit": is_near_limit(),
        "over_limit": F.col("amount") > LARGE_AMOUNT_THRESHOLD,
        "reversal": F.col("amount") < 0,
        "abroad": F.col("location") != F.col("country"),
        "deposit": is_transaction_type(DEPOSIT),
        "withdrawal": is_transaction_type(WITHDRAWAL),
        "self_transfer": F.col("to_self"),
        "busy_day": F.when(has_customer, clip(F.log("same_day"), 0, 3)),
        "long_history": F.when(has_customer, clip(F.log1p("history"), 0, 7)),
    }
    dataset = materialize(
        enriched_tx.select(
            "transaction_id", "transaction_date", *as_features(features), "flagged"
        )
    )
    score = fit_logistic_regression(
        dataset.filter(F.col("transaction_date") < split_date),
        list(features),
        "flagged",
    )
    return dataset.filter(F.col("transaction_date") >= split_date).select(
        "transaction_id", "flagged", score.alias("score")
    )
