"""Tests for date arithmetic and strict parsing. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bursar.functions.dates import (
    epoch_micros,
    lookback_start,
    shift_months,
    timestamp_ntz_literal,
)
from bursar.functions.parsing import parse_amount, parse_date, whole_digits


def evaluate(spark, column_fn, inputs) -> dict:
    return dict(
        zip(
            inputs,
            spark.range(1)
            .select([column_fn(F.lit(value)) for value in inputs])
            .first(),
        )
    )


@pytest.mark.parametrize(
    ("as_of", "months", "bank_window", "plain_shift"),
    [
        (date(2024, 7, 1), 12, date(2023, 7, 1), date(2023, 7, 1)),
        (date(2024, 6, 30), 6, date(2023, 12, 31), date(2023, 12, 30)),
        (date(2024, 8, 30), 6, date(2024, 2, 29), date(2024, 2, 29)),
        (date(2025, 2, 28), 12, date(2024, 2, 29), date(2024, 2, 28)),
    ],
)
def test_only_lookback_start_preserves_month_end(
    as_of, months, bank_window, plain_shift
):
    assert lookback_start(as_of, months) == bank_window
    assert shift_months(as_of, -months) == plain_shift


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    literal = timestamp_ntz_literal(dst_gap_time)
    assert spark.range(1).select(literal, epoch_micros(literal)).first() == (
        dst_gap_time,
        1710037800000001,
    )


def test_parse_amount(spark):
    valid_inputs = {
        " 12.5 ": "12.50",
        "+007": "7",
        "12.505": "12.51",
        "-0.005": "-0.01",
        "9999999999.994": "9999999999.99",
    }
    invalid_inputs = [
        "",
        "9999999999.995",
        "12,50",
        "1e2",
        "NaN",
        ".5",
        "5.",
        "１２",
        "12\n",
        "\t12",
        "- 1",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_amount, expected) == expected


def test_parse_date(spark):
    invalid_inputs = [
        "",
        "2023-02-29",
        "0000-01-01",
        "2024-7-1",
        "2024-07-01 10:00",
        "2024-07-01\n",
        "+2024-07-01",
    ]
    expected = {
        " 2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parse_date, expected) == expected


def test_whole_digits_includes_rounding_carry(spark):
    expected = {
        "0.994": 0,
        "0.995": 1,
        "-00120.5": 3,
        "99.995": 3,
        "909.999": 3,
        "9" * 60 + ".9951": 61,
        "1e9": None,
    }
    assert evaluate(spark, whole_digits, expected) == expected
