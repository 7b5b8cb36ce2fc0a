"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``hour`` follow the session time zone.
Event times here are defined in UTC, so these helpers work on microseconds
since the epoch instead and give the same answer in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate(ts, unit_us: int) -> Column:
    """``ts`` rounded down to a multiple of ``unit_us`` microseconds since the epoch."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_date(ts) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(ts)) / F.lit(HOUR)), F.lit(24)).cast("int")


def iso_weekday(ts) -> Column:
    """ISO weekday of ``ts`` in UTC: Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + 1).cast("int")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time, e.g. ``2024-03-16 00:00:00``."""
    value = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))
