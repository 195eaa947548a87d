"""Helpers for naive timestamps, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_millis(timestamp: datetime) -> int:
    """Return milliseconds since the Unix epoch, treating the naive datetime as UTC."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def format_timestamp(column: str) -> Column:
    """Format a timestamp as `2024-01-31 09:05:00`. Avoids `date_format`, which shifts times in a DST gap."""
    return F.substring_index(F.col(column).cast("string"), ".", 1)
