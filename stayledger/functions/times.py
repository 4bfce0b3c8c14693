"""Arithmetic on timezone-naive (wall-clock) timestamps.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` would convert these through the session time zone and
shift any that fall in a daylight-saving gap, so interval arithmetic is used instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schema import DATE, LONG, TIME

_EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timezone-naive timestamp literal."""
    return F.lit(timestamp.isoformat(" ")).cast(TIME)


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods from start to end, truncated toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast(LONG)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return timestamp - F.pmod(units_since_epoch(timestamp), 1_000_000) * F.lit(
        MICROSECOND
    )


def units_since_epoch(timestamp: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole units from 1970-01-01 00:00:00 to the timestamp."""
    return F.call_function("div", timestamp - timestamp_literal(_EPOCH), F.lit(unit))


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast(DATE), "month")


def reporting_periods(month: Column) -> Column:
    """Return the reporting periods that a month rolls up into: the month (yyyy-MM), its year (yyyy) and 'all'."""
    year = F.format_string("%04d", F.year(month))
    return F.array(F.format_string("%s-%02d", year, F.month(month)), year, F.lit("all"))


def age_on(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on a date. A 29 February birthday falls on 1 March in non-leap years."""

    def to_mmdd(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return (
        F.year(as_of_date)
        - F.year(birth_date)
        - (to_mmdd(as_of_date) < to_mmdd(birth_date)).cast("int")
    )
