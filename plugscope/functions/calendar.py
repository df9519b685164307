"""UTC calendar arithmetic that does not depend on the session time zone.

Readings carry instants (TIMESTAMP).  Reports bucket them by UTC day and UTC
hour.  ``to_date`` would use the session time zone, so days and hours are
computed from epoch microseconds instead; the expressions stay inside
whole-stage codegen.  Window bounds are built as timestamp literals so that
Parquet receives them as pushed-down ``ts`` filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC date (floor division)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour of day (0-23) of an instant."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def utc_midnight(day: dt.date) -> dt.datetime:
    """00:00 UTC of a date, as an aware datetime (a TIMESTAMP literal in Spark)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_start(as_of: dt.date | str | None, days_back: int = 0) -> Column:
    """Start instant of the UTC day ``as_of - days_back``.

    With ``as_of`` None the session's ``current_date()`` is used; the
    optimizer folds it to a literal, so the bound is still pushed down.
    """
    as_of = as_date(as_of)
    if as_of is not None:
        return F.lit(utc_midnight(as_of - dt.timedelta(days=days_back)))
    start_day = F.unix_date(F.date_sub(F.current_date(), days_back)).cast("long")
    return F.timestamp_micros(start_day * F.lit(MICROS_PER_DAY))


def in_utc_days(ts: Column | str, first: dt.date | str, last: dt.date | str) -> Column:
    """``ts`` falls on a UTC date in [first, last]."""
    first, last = as_date(first), as_date(last)
    lo = F.lit(utc_midnight(first))
    hi = F.lit(utc_midnight(last + dt.timedelta(days=1)))
    return (_col(ts) >= lo) & (_col(ts) < hi)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")
