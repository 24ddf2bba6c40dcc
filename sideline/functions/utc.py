"""UTC date and timestamp conversions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_utc_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format the timestamp in UTC, truncated to seconds, e.g. ``2024-09-08 17:19:59``."""
    return _to_utc_ntz(timestamp).cast("string")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return _to_utc_ntz(timestamp).cast("date")
