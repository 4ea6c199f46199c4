"""Reconciled forecasts, opening timelines, outages and error studies, against worked examples and plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from prognos import jobs
from prognos.operators.quantiles import pooled_quantiles
from prognos.plans import drivers as DR
from prognos.plans import error_history as EH
from prognos.plans import hot_spots as HS
from prognos.plans import name_suggestions as N
from prognos.plans import openings as O
from prognos.plans import reconciliation as RC
from prognos.schemas import PRODUCT_SALES
from prognos.sinks import finished_runs, output_root
from tests.frames import d, dec, frame, ts


def as_is(df, name):
    return df


def forecast(site, day, amount, issued="2024-01-01 03:00", i=1, **more):
    return {"id": i, "restaurant": site, "date": d(day), "total_gross": dec(amount), "created_at": issued and ts(issued), **more}


def sold(site, day, net, hour=12):
    return {"restaurant": site, "gastronomic_day": d(day), "hour": hour, "total_net": dec(net), "loaded_at": ts("2024-01-01 03:00")}


def test_feeds_get_one_total_by_the_least_adjustment(spark):
    day = "2024-03-01"
    daily = frame(spark, "predictions", [
        forecast("A", day, 999, "2024-01-01 02:00"), forecast("A", day, 100), forecast("B", day, 100), forecast("C", day, 50)])
    hourly = frame(spark, "predictions_by_hour", [
        forecast("A", day, 60, hour=11), forecast("A", day, 90, hour=12), forecast("A", day, 0, hour=13),
        forecast("B", day, 100, hour=11), forecast("C", day, None, hour=11), forecast("C", day, 50, hour=12)])
    types = frame(spark, "type_predictions", [forecast("A", day, -5, sales_type="eat_in"), forecast("A", day, 500, sales_type="delivery")])
    found = RC.reconciled_forecasts(daily, {"hourly": (hourly, "hour"), "type": (types, "sales_type")})
    # 100 and 150 meet at 120: moving them costs (20² / 100) + (30² / 150) = 10, and any other total more.
    assert {(r.restaurant, r.feed, r.category): round(r.reconciled, 9) for r in found.collect()} == {
        ("A", "daily", "all"): 120, ("A", "hourly", "11"): 48, ("A", "hourly", "12"): 72, ("A", "hourly", "13"): 0,
        ("B", "daily", "all"): 100, ("B", "hourly", "11"): 100}
    assert RC.unequal_totals(found).count() == 0
    wrong = found.selectExpr("restaurant", "date", "feed", "reconciled + int(feed = 'daily' and restaurant = 'B') as reconciled")
    assert [r.restaurant for r in RC.unequal_totals(wrong).collect()] == ["B"]


def rule(i, start, end, opens, closes, site=1, weekday=0):
    return {"id": i, "restaurant_id": site, "day_of_week": weekday, "start_date": d(start), "end_date": end and d(end),
            "start_hour": opens, "end_hour": closes}


def test_a_season_interrupts_the_regular_hours(spark):
    hours = frame(spark, "opening_hours", [
        rule(1, "2024-01-01", None, 10, 20), rule(2, "2024-06-01", "2024-08-31", 8, 23), rule(3, "2024-07-01", "2024-07-31", None, None),
        rule(4, "2024-08-31", "2024-08-30", 1, 2),  # ends before it starts
        rule(5, "2024-01-01", "2024-01-31", 9, 10, weekday=1), rule(6, "2024-01-01", "2024-01-31", 9, 11, weekday=1),
        rule(7, "2024-02-02", "2024-02-03", 9, 10, weekday=1)])
    found = {(r.day_of_week, r.from_date, r.to_date, r.opening_hours_id, r.start_hour) for r in O.opening_hours_timeline(hours).collect()}
    assert found == {
        (0, d("2024-01-01"), d("2024-05-31"), 1, 10), (0, d("2024-06-01"), d("2024-06-30"), 2, 8), (0, d("2024-07-01"), d("2024-07-31"), 3, None),
        (0, d("2024-08-01"), d("2024-08-31"), 2, 8), (0, d("2024-09-01"), None, 1, 10),
        (1, d("2024-01-01"), d("2024-01-31"), 6, 9), (1, d("2024-02-02"), d("2024-02-03"), 7, 9)}


def test_outages_run_across_closed_hours(spark):
    """Open 10 to 13 on Mondays and Tuesdays, from 4 March 2024 (a Monday) on."""
    sites = frame(spark, "restaurants", [{"id": 1, "name": "A"}, {"id": 2, "name": "Never sold"}])
    hours = frame(spark, "opening_hours", [rule(i, "2024-01-01", None, 10, 13, site=i % 3, weekday=i // 3) for i in (1, 4, 2, 5)])
    sales = frame(spark, "sales_data", [
        sold("A", "2024-03-04", 1, 10), sold("A", "2024-03-04", None, 11),  # silent from 12 on Monday to 12 on Tuesday: 4 hours
        sold("A", "2024-03-11", 5, 10), sold("A", "2024-03-11", 5, 3), sold("A ", "2024-03-11", 5, 12), sold("A", "2024-03-12", 5, 12)])

    def found(last):
        return [tuple(r)[2:] for r in O.sales_outages(sales, hours, sites, d(last)).orderBy("start_at").collect()]

    first = (ts("2024-03-04 12:00"), ts("2024-03-05 13:00"), 4)
    assert found("2024-03-10") == [(*first, True)]
    assert found("2024-03-12") == [(*first, False), (ts("2024-03-11 11:00"), ts("2024-03-12 12:00"), 4, False)]
    assert found("2024-03-18")[2:] == []
    assert found("2024-03-19")[2:] == [(ts("2024-03-18 10:00"), ts("2024-03-19 13:00"), 6, True)]


def test_level_shift_is_found_on_its_day(spark):
    days = [f"2024-03-{i:02d}" for i in range(1, 13)]
    forecasts = frame(spark, "predictions", [forecast(s, day, 100) for s in "ABC" for day in days] + [forecast("A", "2024-03-20", 0)])
    sales = frame(spark, "sales_data", [sold("A", day, 90 if i < 7 else 150) for i, day in enumerate(days)]
                  + [sold("A", "2024-03-20", 1)] + [sold("B", day, 100) for day in days] + [sold("C", day, i) for i, day in enumerate(days[:9])])
    found = [tuple(r) for r in EH.error_level_shifts(sales, forecasts).collect()]
    assert found == [("A", 12, d("2024-03-08"), pytest.approx(-10), pytest.approx(50), pytest.approx(1))]


def test_ranges_follow_past_sales_only(spark):
    past = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(21)]
    new = ["2024-02-01", "2024-02-02", "2024-02-03"]
    forecasts = frame(spark, "predictions", [forecast("A", day, 100, "2023-12-01 00:00") for day in past + new]
                      + [forecast("A", "2024-02-01", 7, "2024-02-01 00:00", i=2), forecast("B", new[0], 10, "2023-12-01 00:00")])
    before = [sold("A", day, 50 + 5 * i) for i, day in enumerate(past)]  # ratios 0.50, 0.55 ... 1.50

    def ranges(later):
        ratios = EH.sales_ratios(frame(spark, "sales_data", before + later), forecasts)
        return {(r.restaurant, r.date.isoformat()): (round(r.low, 9), round(r.high, 9), r.inside)
                for r in EH.forecast_ranges(ratios, d("2024-01-31")).collect()}

    found = ranges([sold("A", new[0], 60), sold("A", new[1], 141), sold("B", new[0], None)])
    assert found == {("A", new[0]): (60, 140, True), ("A", new[1]): (60, 140, False), ("A", new[2]): (60, 140, None), ("B", new[0]): (6, 14, None)}
    assert {k: v[:2] for k, v in ranges([]).items()} == {k: v[:2] for k, v in found.items()}


def test_pooled_quantiles_match_numpy(spark):
    rng = random.Random(3)
    values = [rng.choice([rng.gauss(1, 0.2), rng.gauss(0, 5000), 1.0]) for _ in range(501)]
    table = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double").repartition(4)
    at = (0, 0.1, 0.5, 0.9, 0.999, 1)
    assert pooled_quantiles(table, "x", at) == pytest.approx(list(np.quantile(values, at)))
    assert pooled_quantiles(table.where("x = 1").limit(1), "x", at) == [1.0] * 6
    assert pooled_quantiles(table.limit(0), "x", at) == [None] * 6


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_match_comparing_all_pairs(spark):
    rng = random.Random(8)
    names = ["".join(rng.choices("abåø c", k=rng.randint(1, 14))) for _ in range(60)] + ["Bø", "bø ", "Kvern Brygga", ""]
    sites = frame(spark, "restaurants", [{"id": i, "name": name} for i, name in enumerate(names)])
    odd = ["BØ", " kvern brygga ", "kvern bryggen", "zzzzzzzzzzzzzzzzzzzzzzzz", "日本", "  ", "Kvern Brygga"]
    used = odd + ["".join(rng.choices("abåø c", k=rng.randint(1, 14))) for _ in range(60)] + odd[:2]
    tables = [frame(spark, "sales_data", [sold(name, "2024-03-01", 1) for name in part]) for part in (used[:30], [*used[30:], None])]
    found = N.site_name_suggestions(N.unknown_names(tables, sites), sites, as_is).collect()
    expected = set()
    for name, rows in Counter(used).items():
        if name not in names:
            apart = [edit_distance(name.strip().lower(), own.strip().lower()) for own in names]
            expected |= {(name, i, names[i], n, rows) for i, n in enumerate(apart) if n == min(apart)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_drivers_match_a_fit_over_all_days(spark):
    rng, sales, days = random.Random(4), [], [dt.date(2024, 1, 20) + dt.timedelta(days=i) for i in range(70)]
    for site in "AB":
        for day in rng.sample(days, 50):
            sales += [sold(site, day.isoformat(), 1000 + 100 * day.weekday() - 50 * day.month + rng.randint(-20, 20)), sold(site, day.isoformat(), None)]
    sales += [sold("Split", "2024-01-01", 5), sold("Split", "2024-02-06", 9), sold("One", "2024-01-01", 5), sold("Empty", "2024-01-01", None)]
    found = defaultdict(dict)
    for r in DR.sales_drivers(frame(spark, "sales_data", sales)).collect():
        found[r.restaurant][r.driver, r.level] = (r.effect, r.days)
    assert sorted(found) == ["A", "B", "One"] and found["One"] == {("base", 0): (5, 1), ("weekday", 1): (0, 1), ("month", 1): (0, 1)}
    for site in "AB":
        own = [(s["gastronomic_day"], float(s["total_net"])) for s in sales if s["restaurant"] == site and s["total_net"] is not None]
        effects = {key: effect for key, (effect, _) in found[site].items()}
        for kind in ("weekday", "month"):
            assert sum(e for (driver, _), e in effects.items() if driver == kind) == pytest.approx(0, abs=1e-6)
        # At the least squares, what is left over adds up to nothing on any weekday and in any month.
        left = Counter()
        for day, amount in own:
            over = amount - effects["base", 0] - effects["weekday", day.isoweekday()] - effects["month", day.month]
            left.update({("weekday", day.isoweekday()): over, ("month", day.month): over})
        assert all(abs(v) < 1e-6 for v in left.values())
        assert Counter(day.isoweekday() for day, _ in own) == {level: n for (driver, level), (_, n) in found[site].items() if driver == "weekday"}


def test_hot_spot_needs_a_higher_rate_than_all_around_it(spark):
    rows = [("K", "A", w, g, 100, 10) for w in (1, 2) for g in ("soup", "cake")] + [("K", "B", w, g, 100, 10 if g == "soup" or w == 1 else 90)
                                                                                  for w in (1, 2) for g in ("soup", "cake")]
    cells = spark.createDataFrame(rows, "company string, restaurant string, weekday int, product_group string, forecast bigint, error bigint")
    found = {tuple(r)[:4]: round(r.excess, 6) for r in HS.error_hot_spots(cells, as_is).collect()}
    # Each of the three columns is worse where the one bad cell lies, and so is each pair of them; the company says nothing.
    assert found == {
        (None, "B", 2, "cake"): 70, (None, "B", 2, None): 60, (None, "B", None, "cake"): 60, (None, None, 2, "cake"): 60,
        (None, "B", None, None): 40, (None, None, 2, None): 40, (None, None, None, "cake"): 40}
    assert {round(r.excess) for r in HS.error_hot_spots(cells, as_is, count=2).collect()} == {70, 60}


@pytest.fixture
def shop(spark, tmp_path):
    """A folder of small source tables, and a function that replaces some of them."""
    def put(**tables):
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    put(product_sales=spark.createDataFrame([], PRODUCT_SALES), restaurants=frame(spark, "restaurants", [
        {"id": 1, "name": "A", "company": "K"}, {"id": 2, "name": "B", "company": "L"}]))
    return put


def test_new_days_add_their_summaries_and_leave_the_others(spark, shop):
    rng, days = random.Random(6), [(dt.date(2026, 11, 1) + dt.timedelta(days=i)).isoformat() for i in range(29)]
    sales = [sold(site, day, rng.randint(50, 200)) for day in days for site in "AB"]
    forecasts = frame(spark, "predictions", [forecast(site, day, 100) for day in days for site in "AB"])

    def answer(rows):
        folder = shop(sales_data=frame(spark, "sales_data", rows), predictions=forecasts)
        found = {(r.period_days, r.company): (r.n, r.p50, r.p90) for r in jobs.error_quantiles_any_period(spark, folder).collect()}
        return found, finished_runs(spark, f"{output_root(spark, folder)}/error_summaries", "days")

    before, runs = answer(sales[:-2])
    assert len(runs) == 1 and answer(sales[:-2]) == (before, runs)
    after, more = answer(sales)
    assert len(more) == 2
    assert spark.read.parquet(more[0]).select("run_date").distinct().count() == 1
    assert before[7, "K"][0] == 6 and after[7, "K"][0] == 7 and after[28, "all"][0] == 56 and after[182, "all"][0] == 58
    for days_back, n in ((7, 14), (28, 56)):
        errors = sorted(abs(float(s["total_net"]) - 100) for s in sales[-n:])
        for value, q in zip(after[days_back, "all"][1:], (0.5, 0.9)):
            assert sum(e < value for e in errors) <= (q + 0.02) * n + 1 and sum(e <= value for e in errors) >= (q - 0.02) * n - 1
