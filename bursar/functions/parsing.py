"""Strict parsing of amount and date strings.

Spark's casts are too permissive for the ledger (exponents, single-digit months, trailing times),
so values are validated against a regex before casting. Invalid values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bursar.functions.money import AMOUNT_TYPE
from bursar.functions.nulls import is_true

# Anchor with \z because $ also matches before a trailing newline.
_NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_DIGITS_PATTERN = r"^[+-]?0*+([0-9]*)"
_ROUNDING_CARRY_PATTERN = r"^[+-]?0*+9*+[.]99[5-9]"


def is_not_blank(text: Column) -> Column:
    """Return whether the string contains any non-space character."""
    return is_true(F.trim(text) != "")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal, rounding half away from zero to two places. Return null if invalid or on overflow."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast(AMOUNT_TYPE))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null if invalid."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def whole_digits(text: Column) -> Column:
    """Count the integer digits of a plain decimal after rounding to two places.

    Operates on the string, so it also handles numbers that would overflow any decimal type.
    """
    trimmed = F.trim(text)
    digit_count = F.length(F.regexp_extract(trimmed, _INTEGER_DIGITS_PATTERN, 1))
    return F.when(
        trimmed.rlike(_NUMBER_PATTERN),
        digit_count + trimmed.rlike(_ROUNDING_CARRY_PATTERN).cast("int"),
    )
