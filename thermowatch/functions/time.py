"""UTC time buckets computed from epoch values.

These do not depend on the session time zone, so a job gives the same days
and hours whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, truncated (floor) like the detectors use."""
    return F.unix_seconds(ts)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def segment_of(ts: Column, seconds: int) -> Column:
    """Index of the fixed-length time segment a timestamp falls in."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
