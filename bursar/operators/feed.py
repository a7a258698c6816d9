"""Validate, parse and deduplicate the raw transaction feed into ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bursar.functions.parsing import is_not_blank, parse_amount, parse_date
from bursar.operators.loading import blank_text_to_null, exceeds_max_length
from bursar.scale.groups import with_group_totals
from bursar.scale.hot_keys import HotKeys
from bursar.scale.joins import filter_matching_rows, with_membership
from bursar.sources.schemas import TABLES
from bursar.sources.scratch import materialize

LOADED = "loaded"
DUPLICATE_KEY = "repeated_key"

_LEDGER_TABLE = TABLES["bank_transactions"]


def with_validation_errors(
    messages: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add `fault`: each message's first validation error, or null if it is valid. Expects deduplicated messages.

    Missing values pass every check except the one for the transaction id.
    """
    existing_ids = materialize(
        filter_matching_rows(
            ledger.select("transaction_id"), messages, ["transaction_id"]
        )
    )
    enriched = with_membership(messages, customers, "customer_id", "known_customer")
    enriched = with_membership(
        enriched,
        existing_ids,
        "transaction_id",
        "in_ledger",
        HotKeys(messages, "transaction_id"),
    )
    raw_amount = F.col("amount")
    raw_date = F.col("transaction_date")
    error = (
        F.when(F.col("transaction_id").isNull(), "no_key")
        .when(
            is_not_blank(raw_amount) & parse_amount(raw_amount).isNull(), "bad_amount"
        )
        .when(is_not_blank(raw_date) & parse_date(raw_date).isNull(), "bad_date")
        .when(exceeds_max_length(_LEDGER_TABLE), "too_long")
        .when(
            F.col("customer_id").isNotNull() & ~F.col("known_customer"), "no_customer"
        )
        .when(F.col("in_ledger"), "already_loaded")
    )
    return enriched.select(*messages.columns, error.alias("fault"))


def with_load_outcomes(
    messages: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add `outcome`: the validation error, `LOADED` for a transaction's first valid message, or `DUPLICATE_KEY`."""
    first_valid_agg = {
        "first_sound": F.min(F.when(F.col("fault").isNull(), F.col("message_id")))
    }
    validated = with_validation_errors(messages, customers, ledger)
    with_first_valid = with_group_totals(
        validated,
        HotKeys(messages, "transaction_id"),
        {"transaction_id": first_valid_agg},
    )
    dedup_outcome = F.when(
        F.col("message_id") == F.col("first_sound"), LOADED
    ).otherwise(DUPLICATE_KEY)
    return with_first_valid.select(
        *messages.columns, F.coalesce("fault", dedup_outcome).alias("outcome")
    )


def is_loaded() -> Column:
    """Return whether a message's `outcome` marks it as loaded into the ledger."""
    return F.col("outcome") == LOADED


def build_outcome_report(outcomes: DataFrame) -> DataFrame:
    """Return each message's outcome, with the parsed amount and date for loaded messages."""
    loaded_columns = [
        F.when(is_loaded(), value).alias(name)
        for name, value in _parse_typed_columns().items()
    ]
    return outcomes.select("message_id", "transaction_id", "outcome", *loaded_columns)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse valid messages into ledger rows, keeping `message_id`."""
    return blank_text_to_null(
        messages.withColumns(_parse_typed_columns()).select(
            "message_id", *_LEDGER_TABLE.columns
        )
    )


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_messages` by transaction id, keeping the row with the lowest message id."""
    value_columns = [column for column in df.columns if column != "transaction_id"]
    deduplicated = df.groupBy("transaction_id").agg(
        F.min_by(F.struct(*value_columns), "message_id").alias("first")
    )
    return deduplicated.select("transaction_id", "first.*")


def _parse_typed_columns() -> dict[str, Column]:
    return {
        "amount": parse_amount(F.col("amount")),
        "transaction_date": parse_date(F.col("transaction_date")),
    }
