"""Timestamp, date and week expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 with milliseconds and either Z or an offset such as +02:00: 2025-01-06T10:15:30.250Z.
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)\z"
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse a scoring console timestamp, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def millis_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)
