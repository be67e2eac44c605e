"""Time helpers that do not depend on the session time zone.

Timestamps are instants.  Calendar days and hours are taken in UTC by integer
arithmetic on epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microseconds included."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def hour_bucket(ts: Column) -> Column:
    """Whole UTC hours since the epoch: a bucket id for spreading one key's rows over tasks."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR))
