"""Time buckets computed from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def hour_start(ts: Column) -> Column:
    """UTC start of the hour of ``ts``; NULL stays NULL."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``; NULL stays NULL."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_day(ts: Column) -> Column:
    """Whole days since 1970-01-01 UTC, floored; 0 when ``ts`` is NULL."""
    return F.coalesce(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("bigint"), F.lit(0).cast("bigint"))


def month_of_date(d: Column) -> Column:
    """``yyyyMM`` of a date; NULL stays NULL."""
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lpad(F.month(d).cast("string"), 2, "0"))


def month_of(ts: Column) -> Column:
    """``yyyyMM`` of the UTC date of ``ts``; NULL stays NULL."""
    return month_of_date(utc_date(ts))


def instant(value) -> Column:
    """A timestamp literal for ``value`` (a UTC ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text in UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def trailing_bounds(ts: Column, as_of, seconds: int) -> Column:
    """``ts``, cut to whole seconds, lies in ``(as_of - seconds, as_of]``; NULL for NULL.

    Plain comparisons with constants, so as a filter both bounds reach the Parquet scan.
    """
    end = F.unix_seconds(instant(as_of))
    return (ts >= F.timestamp_seconds(end - F.lit(seconds - 1))) & (ts < F.timestamp_seconds(end + F.lit(1)))


def in_trailing_window(ts: Column, as_of, seconds: int) -> Column:
    """``trailing_bounds`` as a flag that is false for NULL."""
    return F.coalesce(trailing_bounds(ts, as_of, seconds), F.lit(False))
