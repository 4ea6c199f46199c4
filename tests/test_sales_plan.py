"""The hourly plan against a worked example, and the challenger against the forecast it has to beat."""

from __future__ import annotations

import datetime as dt

from prognos import jobs
from prognos.plans import openings as O
from prognos.plans import sales_plan as SP
from prognos.sinks import output_root
from prognos.sources import fs
from tests.frames import d, dec, frame, ts


def test_plan_shares_the_newest_amount_over_open_hours(spark):
    """Open from 10 to 13 on Fridays, closed on Saturdays. 1 March 2024 is a Friday."""
    sites = frame(spark, "restaurants", [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}])
    hours = frame(spark, "opening_hours", [
        {"id": i, "restaurant_id": i, "day_of_week": 4, "start_hour": 10, "end_hour": 13, "start_date": d("2024-01-01")} for i in (1, 2)]
        + [{"id": 3, "restaurant_id": 1, "day_of_week": 5, "start_date": d("2024-01-01")}])

    def row(i, site, day, amount, issued="2024-02-01", **more):
        return {"id": i, "restaurant": site, "date": d(day), "total_gross": dec(amount), "created_at": ts(issued), **more}

    forecasts = frame(spark, "predictions", [row(1, "A", "2024-03-01", 500), row(2, "B", "2024-03-01", 10), row(3, "A", "2024-03-02", 10),
                                             row(4, "B", "2024-03-08", -1), row(5, "A", "2024-03-08", 9), row(6, "a", "2024-03-01", 9)])
    overrides = frame(spark, "user_predictions", [row(1, "A", "2024-03-01", 100), row(2, "A", "2024-03-01", 7, "2024-01-01"),
                                                  row(3, "B", "2024-03-01", 5), row(4, "B", "2024-03-01", None, "2024-02-02")])
    by_hour = frame(spark, "predictions_by_hour", [
        row(10 * i + h, site, day, amount, hour=h) for i, (site, day, amounts) in enumerate([
            ("A", "2024-03-01", (9, 1, 1, 1, 9)), ("B", "2024-03-01", (1, -1, None, 3, 1)), ("A", "2024-03-02", (1, 1, 1, 1, 1)),
            ("B", "2024-03-08", (1, 1, 1, 1, 1)), ("A", "2024-03-08", (1, 0, 0, 0, 1)), ("a", "2024-03-01", (1, 1, 1, 1, 1))])
        for h, amount in enumerate(amounts, 9)])
    ready = SP.hours_to_plan(overrides, forecasts, by_hour, O.opening_hours_timeline(hours), sites)
    plan = SP.hourly_sales_plan(ready)
    assert sorted((r.restaurant, r.hour, float(r.amount), r.source) for r in plan.collect()) == [
        ("A", 10, 33.33, "override"), ("A", 11, 33.34, "override"), ("A", 12, 33.33, "override"), ("B", 12, 10.0, "forecast")]
    assert {(r.restaurant, r.date.day, r.reason) for r in SP.unplanned_days(ready).collect()} == {
        ("a", 1, "no account of that name"), ("A", 2, "closed"), ("B", 8, "no positive amount for the day"),
        ("A", 8, "no forecast for the open hours")}
    assert SP.wrong_totals(plan, ready).count() == 0 and SP.wrong_totals(plan.where("hour < 12"), ready).count() == 1


def test_challenger_learns_from_earlier_days_only_and_beats_last_week(spark, sf001):
    jobs.challenger_forecast(spark, sf001)
    table = f"{output_root(spark, sf001)}/challenger_forecast/runs"
    contest = spark.read.parquet(f"{table}/{max(fs.child_names(spark, table))}/contest").first()
    assert contest.days > 50 and contest.challenger_error <= contest.last_week_error

    first, days = d("2024-03-04"), [(d("2024-02-01") + dt.timedelta(days=i)).isoformat() for i in range(40)]
    rows = [{"restaurant": "A", "gastronomic_day": d(day), "hour": 12, "total_net": dec(100 + d(day).weekday())} for day in days]
    phase = {"test": (first, first + dt.timedelta(days=6))}

    def expected(some):
        found = SP.challenger_forecast(frame(spark, "sales_data", some), frame(spark, "predictions", []), phase).collect()
        return {r.date: r.challenger for r in found}

    assert expected(rows) == expected([r for r in rows if r["gastronomic_day"] < first]) == {
        first + dt.timedelta(days=i): 100 + i for i in range(7)}
