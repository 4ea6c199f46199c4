"""Jobs that split or clean the source tables, and consecutive runs that share a baseline."""

from __future__ import annotations

import datetime as dt
import json

from prognos import jobs
from prognos.plans import digest as D
from prognos.plans import upkeep as U
from prognos.settings import RunSettings
from prognos.sources import Tables, load_tables
from tests.frames import d, dec, frame, ts


def batch(restaurant, net, loaded="2024-03-02 03:00", day="2024-03-01", hour=12):
    return {"gastronomic_day": d(day), "restaurant": restaurant, "hour": hour, "total_net": dec(net),
            "total_gross": dec(net), "loaded_at": ts(loaded)}


def test_clean_sales_count_each_batch_once_and_set_nameless_rows_aside(spark):
    sites = frame(spark, "restaurants", [{"id": 1, "name": "Ås"}, {"id": 2, "name": "Bo"}, {"id": 3, "name": "BO "}])
    sales = frame(spark, "sales_data", [
        batch("Ås", 10), batch("Ås", 10), batch("ås ", 10), batch("Ås", 10, loaded="2024-03-03 03:00"), batch("Ås", None),
        batch("Bo", -5), batch("bo", 7), batch(None, 1), batch("Elsewhere", 2),
    ])
    placed = U.with_site(sales, sites)
    assert sorted(str(r.restaurant) for r in placed.where("site is null").collect()) == ["Elsewhere", "None", "bo"]
    day = d("2024-03-01")
    assert sorted(map(tuple, U.clean_daily_sales(placed).collect())) == [
        (1, "Ås", day, dec(20), dec(20), 3, 2), (2, "Bo", day, dec(-5), dec(-5), 1, 0)]


def test_archive_keeps_what_reports_need(spark):
    rows = [  # id, target day, issue time, part
        (1, "2024-03-09", "2024-03-07 03:00", "archived"), (2, "2024-03-09", "2024-03-08 03:00", "kept"),
        (3, "2024-03-09", "2024-03-08 03:00", "kept"), (4, "2024-03-09", None, "kept"),
        (5, "2024-03-10", "2024-03-07 03:00", "kept"), (6, "2024-03-10", "2024-03-08 03:00", "kept"),
        (7, "2024-03-08", "2024-03-10 00:00", "kept"), (8, "2024-03-08", "2024-03-10 01:00", "kept"),
    ]
    forecasts = frame(spark, "predictions", [
        {"id": i, "date": d(day), "restaurant": "A", "created_at": at and ts(at)} for i, day, at, _ in rows])
    parts = U.with_archive_flag(forecasts, dt.date(2024, 3, 10))
    assert {r.id: r.part for r in parts.collect()} == {i: part for i, _, _, part in rows}
    again = U.with_archive_flag(parts.where("part = 'kept'").drop("part"), dt.date(2024, 3, 10))
    assert again.where("part = 'archived'").count() == 0


def test_digest_is_the_same_over_the_forecasts_that_stay(spark, sf0001):
    tables = load_tables(spark, sf0001)
    kept = Tables(spark, sf0001, frames={"predictions": jobs.forecast_archive(spark, sf0001)})
    assert kept["predictions"].count() < tables["predictions"].count()
    over = [sorted(map(str, D.daily_digest(t, RunSettings()).collect())) for t in (tables, kept)]
    assert over[0] == over[1]


def test_second_run_does_not_repeat_accepted_opening_hours(spark, sf0001):
    rows = jobs.monitoring_cycle(spark, sf0001).where("section_no = 2").collect()
    first, second = ([r for r in rows if r.run_date == dt.date(2026, 11, day)] for day in (29, 30))
    assert first and all(json.loads(r.payload) for r in first)
    assert [(r.payload, r.message) for r in second] == [(None, "There are currently no changes in opening hours")]
