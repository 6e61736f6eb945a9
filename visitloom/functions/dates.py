"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal; ``F.lit`` would add a time zone."""
    return F.expr(f"timestamp_ntz '{value.isoformat()}'")


def within(timestamp_col: str, start: Column, end: Column) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    timestamp = F.col(timestamp_col)
    return (timestamp >= start) & (timestamp < end)


def shift_months(timestamp_col: Column | str, months: int) -> Column:
    """Add calendar months to a timestamp. Unlike ``add_months``, this preserves the time of day."""
    return F.timestamp_add("MONTH", F.lit(months), timestamp_col)


def month_floor(timestamp_col: Column | str, months_back: int = 0) -> Column:
    """Truncate a timestamp to the start of its month, then subtract ``months_back`` months."""
    return F.add_months(F.trunc(timestamp_col, "month"), -months_back).cast(
        "timestamp_ntz"
    )


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries between two timestamps; January 31 to February 1 returns 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    return F.sequence(
        F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month")
    )


def hours_since_epoch(timestamp_col: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return F.unix_date(F.to_date(timestamp_col)).cast("long") * 24 + F.hour(
        timestamp_col
    )


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that puts the latest timestamp first in an ascending struct sort."""
    return to_timestamp_ntz_literal(date(1970, 1, 1)) - F.col(timestamp_col)
