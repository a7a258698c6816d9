"""Date and timestamp helpers.

Jobs never read the system clock. Each takes `as_of` (a date) or `now` (a naive datetime), so runs
are reproducible and can be backfilled. These helpers do not depend on the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Snapshot time of the current extracts, used as the default reference time for all jobs.
EXTRACT_TIME = datetime(2024, 7, 1)
EXTRACT_DATE = EXTRACT_TIME.date()


def day_before(day: date) -> date:
    """Return the previous day, which is the last complete day at the start of `day`."""
    return day - timedelta(days=1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def lookback_start(as_of: date, months: int) -> date:
    """Return the start date of a bank report's lookback window. A month-end `as_of` gives a month-end start."""
    start = shift_months(as_of, -months)
    return month_end(start) if as_of == month_end(as_of) else start


def is_in_lookback(
    as_of: date, months: int, date_col: str = "transaction_date"
) -> Column:
    """Return whether a row is in the lookback window. There is no upper bound, so future-dated rows are included."""
    return F.col(date_col) >= lookback_start(as_of, months)


def filter_to_lookback(
    df: DataFrame, as_of: date, months: int, date_col: str = "transaction_date"
) -> DataFrame:
    """Filter to the rows in the lookback window."""
    return df.filter(is_in_lookback(as_of, months, date_col))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_months(start: Column | date, end: Column | date) -> Column:
    """Generate one row per month from `start` to `end` inclusive. Both must be the first day of a month."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))


def explode_days(start: Column | date, end: Column | date) -> Column:
    """Generate one row per day from `start` to `end` inclusive."""
    epoch_days = F.sequence(F.unix_date(F.lit(start)), F.unix_date(F.lit(end)))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    seconds = (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(20,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
