"""The many-day digest equals the digest computed day by day."""

from __future__ import annotations

import datetime as dt

from prognos.plans import digest as D
from prognos.plans import digest_history as H
from prognos.settings import RunSettings
from prognos.sources import load_tables


def by_day(rows):
    out = {}
    for r in rows:
        out.setdefault(r["run_date"], []).append(repr(tuple(r)))
    return {k: sorted(v) for k, v in out.items()}


def test_many_days_equal_single_days(spark, sf0001):
    tables = load_tables(spark, sf0001)
    settings = RunSettings()
    # The first of a month (the period turns back to the previous month), a day
    # in between and the snapshot's run day.
    days = [dt.date(2026, 11, 1), dt.date(2026, 11, 16), dt.date(2026, 11, 30)]
    many = by_day(H.digest_over_days(tables, settings, days).collect())
    for day in days:
        single = D.daily_digest(tables, settings.at(dt.datetime.combine(day, settings.as_of.time()))).collect()
        assert many[day] == sorted(repr(tuple(r)) for r in single), day
