"""Date and timestamp helpers whose results don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return calendar_day(to_utc_timestamp_ntz(timestamp))


def calendar_day(timestamp_ntz: Column | str) -> Column:
    """Return the date part of a ``timestamp_ntz``."""
    return F.to_date(timestamp_ntz)


def calendar_month(timestamp_ntz: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` or date to the first day of its month."""
    return F.trunc(calendar_day(timestamp_ntz), "month")


def format_timestamp(timestamp_ntz: Column) -> Column:
    """A wall time as text like ``2025-03-09 14:05:00``. The fraction of a second is cut off."""
    return F.substring_index(timestamp_ntz.cast("string"), ".", 1)
