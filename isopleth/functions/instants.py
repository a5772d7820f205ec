"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
    window,
    year,
)

from isopleth.functions.columns import column

_SECONDS_PER_DAY = 86_400


def utc_instant(text: str) -> Column:
    """Build a timestamp literal from an ISO date or datetime, such as ``2022-12-01``.

    UTC is assumed unless the string includes an offset.
    """
    parsed = datetime.fromisoformat(text)
    return lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def utc_year(timestamp: str | Column) -> Column:
    """Extract the UTC year from a timestamp."""
    epoch_day = floor(unix_seconds(column(timestamp)) / _SECONDS_PER_DAY).cast("int")
    return year(date_from_unix_date(epoch_day))


def utc_week(timestamp: str | Column) -> Column:
    """Return a seven-day tumbling window starting on Monday at 00:00 UTC.

    Without the offset, windows would align to the Unix epoch and start on Thursday.
    """
    return window(column(timestamp), "7 days", startTime="4 days")
