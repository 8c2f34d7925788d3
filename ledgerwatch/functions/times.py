"""Date and TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


def _origin() -> Column:
    return F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def day_literal(day: date | None) -> Column:
    """Build a DATE literal. Unlike ``lit``, supports years before 1000, as found in bad input."""
    return F.expr(f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS DATE)")


def time_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return _as_column(timestamp).cast("date")


def is_at_night(timestamp: Column | str) -> Column:
    """Check whether a timestamp falls between 00:00 (inclusive) and 06:00 (exclusive)."""
    return F.hour(timestamp) < 6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (_as_column(end) - _as_column(start)).cast("long")


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, for range-based window frames."""
    return ((_as_column(timestamp) - _origin()).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    seconds = seconds_between(_origin(), timestamp)
    return F.call_function("div", seconds, F.lit(int(width.total_seconds())))


def bucket_start(bucket: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return _origin() + _as_column(bucket) * F.lit(width)
