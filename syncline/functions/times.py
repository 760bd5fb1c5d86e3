"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. The duration constants above use the same unit."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_whole_units(micros: Column, unit: int) -> Column:
    """Convert a duration in microseconds to whole units using floor division."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def truncate_timestamp(timestamp: Column | str, unit: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other fixed interval."""
    return F.timestamp_micros(to_whole_units(F.unix_micros(timestamp), unit) * unit)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        to_whole_units(F.unix_micros(timestamp), DAY).cast("int")
    )
