"""Time helpers that do not depend on the session time zone.

Hours, minutes and days are cut on the UTC epoch with integer arithmetic, so a job
gives the same buckets whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Report times at or above this are not epoch seconds (milliseconds, typically).
EPOCH_SECONDS_LIMIT = 10**11


def plausible_epoch(updated: Column) -> Column:
    """``updated`` can be epoch seconds: not null and in ``[0, 10^11)``."""
    return updated.isNotNull() & (updated >= 0) & (updated < F.lit(EPOCH_SECONDS_LIMIT))


def floor_epoch(seconds: Column, width: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``width`` (integer)."""
    return (F.floor(seconds / F.lit(width)) * F.lit(width)).cast("long")


def epoch_bucket_ts(seconds: Column, width: int) -> Column:
    """Start of the ``width``-second bucket holding epoch ``seconds``, as a timestamp."""
    return F.timestamp_seconds(floor_epoch(seconds, width))


def ts_seconds(ts: Column) -> Column:
    """Timestamp as epoch seconds with fraction (double)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def ts_bucket(ts: Column, width: int) -> Column:
    """Timestamp truncated to a ``width``-second bucket of UTC epoch time."""
    return F.timestamp_seconds(floor_epoch(F.unix_seconds(ts), width))


def ts_hour(ts: Column) -> Column:
    return ts_bucket(ts, 3600)


def epoch_day(seconds: Column) -> Column:
    """UTC calendar date of epoch ``seconds``."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
