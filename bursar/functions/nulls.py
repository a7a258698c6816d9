"""Null-handling helpers for conditions, counts and strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def count_or_zero(name: str) -> Column:
    """Replace null counts, such as those from an outer join, with 0, keeping the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, without trimming whitespace."""
    return F.when(text != "", text)
