"""Date and time bounds derived from a run's ``as_of``.

Bounds are computed once in Python and enter plans as literals, so Catalyst
folds them and pushes the resulting ranges into the parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_lit(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def ts_lit(t: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the Python and session zones."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def on_day(ts: Column | str, d: dt.date) -> Column:
    """The timestamp falls on calendar day ``d``, as a half-open range."""
    col = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(d)
    return (col >= ts_lit(start)) & (col < ts_lit(start + dt.timedelta(days=1)))


def month_to_date(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """First of the month of the day before ``as_of``, and that day.

    A run on the 1st therefore covers the whole previous month.
    """
    last = as_of.date() - dt.timedelta(days=1)
    return last.replace(day=1), last


def horizon(as_of: dt.datetime, days: int = 14) -> tuple[dt.date, dt.date]:
    """The ``days`` target days after the run day: today + 1 ... today + days."""
    today = as_of.date()
    return today + dt.timedelta(days=1), today + dt.timedelta(days=days)


def override_cutoff(as_of: dt.datetime) -> dt.datetime:
    """Yesterday at 01:01, keeping the run's own seconds and microseconds."""
    return (as_of - dt.timedelta(days=1)).replace(hour=1, minute=1)


def month_bounds(day: Column) -> tuple[Column, Column]:
    """First and last day of the calendar month of a date column."""
    return F.trunc(day, "month"), F.last_day(day)
