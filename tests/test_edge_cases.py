"""Edge cases of the report semantics, each on a few hand-made rows."""

from __future__ import annotations

import datetime as dt

from prognos.functions import periods as P
from prognos.operators.sites import SiteList
from prognos.plans import digest as D
from prognos.plans import reports as R
from prognos.schemas import FEEDS
from prognos.settings import RunSettings
from tests.frames import d, dec, frame, tables, ts

AS_OF = dt.datetime(2024, 3, 10, 4, 15)


def sites(spark, *names):
    return SiteList(frame(spark, "monitored_restaurants",
                          [{"site_pos": i + 1, "restaurant": n} for i, n in enumerate(names)]))


def fc(spark, rows):
    return frame(spark, "predictions", [
        {"id": i, "date": d(day), "restaurant": r, "total_gross": dec(g), "created_at": ts(c) if c else None}
        for i, day, r, g, c in rows])


def sales(spark, rows):
    return frame(spark, "sales_data", [
        {"gastronomic_day": d(day), "restaurant": r, "total_net": dec(n), "hour": 12, "loaded_at": ts("2024-03-10")}
        for day, r, n in rows])


def test_month_to_date_on_the_first_covers_previous_month():
    assert P.month_to_date(dt.datetime(2024, 3, 1, 4, 15)) == (d("2024-02-01"), d("2024-02-29"))


def test_month_to_date_drops_zero_and_null_forecasts(spark):
    f = fc(spark, [(1, "2024-03-05", "A", 0, "2024-03-04 03:00"), (2, "2024-03-06", "A", None, "2024-03-05 03:00"),
                   (3, "2024-03-07", "A", 100, "2024-03-06 03:00")])
    s = sales(spark, [("2024-03-05", "A", 50), ("2024-03-06", "A", 70), ("2024-03-07", "A", 110)])
    [row] = R.month_to_date_error(s, f, sites(spark, "A"), AS_OF).collect()
    assert (row["sales"], row["forecast"], row["avg_abs_pct_diff"]) == (dec(110), dec(100), dec(10))


def test_month_to_date_rounds_half_to_even(spark):
    f = fc(spark, [(1, "2024-03-05", "A", 800, "2024-03-04 03:00")])
    s = sales(spark, [("2024-03-05", "A", 801)])
    [row] = R.month_to_date_error(s, f, sites(spark, "A"), AS_OF).collect()
    assert row["avg_abs_pct_diff"] == dec(0.12)


def drift(spark, rows, names=("A",)):
    return {(r["restaurant"], r["date"]): r["overall_percentage_change"]
            for r in R.forecast_drift(fc(spark, rows), sites(spark, *names), AS_OF).collect()}


def test_drift_rounds_half_away_from_zero(spark):
    got = drift(spark, [(1, "2024-03-12", "A", 800, "2024-03-01 03:00"), (2, "2024-03-12", "A", 801, "2024-03-02 03:00")])
    assert got[("A", d("2024-03-12"))] == "0.13"


def test_drift_opposite_changes_are_stable(spark):
    got = drift(spark, [(1, "2024-03-12", "A", 100, "2024-03-01 03:00"), (2, "2024-03-12", "A", 110, "2024-03-02 03:00"),
                        (3, "2024-03-13", "A", 100, "2024-03-01 03:00"), (4, "2024-03-13", "A", 90, "2024-03-02 03:00")])
    assert got[("A", None)] == "Stable"


def test_drift_single_negative_change_is_decreasing(spark):
    got = drift(spark, [(1, "2024-03-12", "A", 100, "2024-03-01 03:00"), (2, "2024-03-12", "A", 90, "2024-03-02 03:00")])
    assert got[("A", None)] == "Decreasing"


def test_drift_ignores_forecasts_for_today(spark):
    got = drift(spark, [(1, "2024-03-10", "A", 100, "2024-03-01 03:00"), (2, "2024-03-10", "A", 200, "2024-03-02 03:00")])
    assert got == {("A", None): "No Data"}


def test_null_issue_time_is_last_in_drift_and_ignored_by_latest(spark):
    rows = [(1, "2024-03-12", "A", 100, "2024-03-01 03:00"), (2, "2024-03-12", "A", 150, None)]
    assert drift(spark, rows)[("A", d("2024-03-12"))] == "50.00"
    f = fc(spark, rows)
    s = sales(spark, [("2024-03-12", "A", 100)])
    [row] = R.trailing_sales_vs_forecast(s, f, sites(spark, "A")).collect()
    assert row["forecast"] == dec(100)


def test_trailing_zero_sales_gives_null_percentage(spark):
    f = fc(spark, [(1, "2024-03-05", "A", 100, "2024-03-04 03:00")])
    s = sales(spark, [("2024-03-05", "A", 50), ("2024-03-05", "A", -50)])
    [row] = R.trailing_sales_vs_forecast(s, f, sites(spark, "A")).collect()
    assert row["sales"] == dec(0) and row["percentage_change"] is None


def test_trailing_first_site_without_sales_has_no_row(spark):
    f = fc(spark, [(1, "2024-03-05", "B", 100, "2024-03-04 03:00")])
    s = sales(spark, [("2024-03-05", "B", 50)])
    got = R.trailing_sales_vs_forecast(s, f, sites(spark, "A", "B")).collect()
    assert [(r["sn"], r["restaurant"]) for r in got] == [(1, "B")]


def test_override_cutoff_keeps_run_seconds():
    assert P.override_cutoff(dt.datetime(2024, 3, 10, 4, 15, 30)) == dt.datetime(2024, 3, 9, 1, 1, 30)


def test_site_with_only_null_timestamps_sorts_first(spark):
    feeds = {f: frame(spark, t, []) for f, t in FEEDS}
    feeds["daily"] = frame(spark, "predictions", [
        {"id": 1, "date": d("2024-03-11"), "restaurant": "A", "created_at": ts("2024-03-10 03:00")},
        {"id": 2, "date": d("2024-03-11"), "restaurant": "N", "created_at": None}])
    got = [(r["sn"], r["restaurant"], r["daily"]) for r in R.feed_freshness(feeds, ()).orderBy("sn").collect()]
    assert got == [(1, "N", None), (2, "A", d("2024-03-10"))]


def test_names_with_special_characters_match_exactly(spark):
    # Invented site names with an apostrophe, a Norwegian letter and a case or spacing variant.
    names = ("Kvern Torg'et", "Kvern Sjøsiden")
    f = fc(spark, [(1, "2024-03-10", "Kvern Torg'et", 100, "2024-03-10 03:00"),
                   (2, "2024-03-10", "Kvern Sjøsiden", 100, "2024-03-10 03:00"),
                   (3, "2024-03-10", "kvern sjøsiden", 100, "2024-03-10 03:00"),
                   (4, "2024-03-10", "Kvern Sjøsiden ", 100, "2024-03-10 03:00")])
    f = f.withColumn("percentage_difference", f["total_gross"])
    got = sorted(r["restaurant"] for r in R.unusual_forecasts(f, sites(spark, *names), AS_OF).collect())
    assert got == sorted(names)


def test_empty_tables_give_placeholders_and_no_data_rows(spark):
    t = tables(spark, monitored_restaurants=[{"site_pos": 1, "restaurant": "A"}, {"site_pos": 2, "restaurant": "B"}])
    rows = D.daily_digest(t, RunSettings(as_of=AS_OF)).collect()
    messages = sorted((r["section_no"], r["row_no"]) for r in rows if r["message"] is not None)
    assert messages == [(1, 0), (2, 0), (5, 0)]
    drift_rows = [r for r in rows if r["section_no"] == 7]
    assert len(drift_rows) == 2 and all('"No Data"' in r["payload"] for r in drift_rows)
    assert len(rows) == 5


def test_repeated_monitored_name_keeps_first_position(spark):
    s = SiteList(frame(spark, "monitored_restaurants", [{"site_pos": 1, "restaurant": "A"},
                                                         {"site_pos": 2, "restaurant": "B"},
                                                         {"site_pos": 3, "restaurant": "A"}]))
    assert sorted(tuple(r) for r in s.all_sites().collect()) == [("A", 1), ("B", 2)]


def test_feed_gap_days_lists_each_missing_day_once(spark):
    from prognos.plans import feeds as FD
    # Runs on the 1st (twice), 2nd, 5th and 7th; a NULL issue time and a NULL site count for nothing.
    daily = fc(spark, [(1, "2024-03-03", "A", 1, "2024-03-01 03:00"), (2, "2024-03-04", "A", 1, "2024-03-01 23:59"),
                       (3, "2024-03-04", "A", 1, "2024-03-02 03:00"), (4, "2024-03-06", "A", 1, "2024-03-05 03:00"),
                       (5, "2024-03-08", "A", 1, "2024-03-07 03:00"), (6, "2024-03-08", "A", 1, None),
                       (7, "2024-03-08", None, 1, "2024-03-03 03:00"), (8, "2024-03-02", "B", 1, "2024-03-01 03:00")])
    empty = {feed: frame(spark, table, []) for feed, table in FEEDS if feed != "daily"}
    rows = FD.feed_gap_days({"daily": daily, **empty}).orderBy("missing_day").collect()
    assert [(r.feed, r.restaurant, r.missing_day, r.previous_run_day, r.next_run_day) for r in rows] == [
        ("daily", "A", d("2024-03-03"), d("2024-03-02"), d("2024-03-05")),
        ("daily", "A", d("2024-03-04"), d("2024-03-02"), d("2024-03-05")),
        ("daily", "A", d("2024-03-06"), d("2024-03-05"), d("2024-03-07")),
    ]


def test_override_effect_replaces_forecast_only_where_an_override_has_an_amount(spark):
    from prognos.plans import accuracy as A_
    f = fc(spark, [(1, "2024-03-01", "A", 100, "2024-02-28 03:00"), (2, "2024-03-01", "A", 90, "2024-02-29 03:00"),
                   (3, "2024-03-02", "A", 100, "2024-03-01 03:00"), (4, "2024-03-03", "A", 100, "2024-03-02 03:00")])
    s = sales(spark, [("2024-03-01", "A", 60), ("2024-03-01", "A", 60), ("2024-03-02", "A", 100),
                      ("2024-03-03", "A", 80), ("2024-03-04", "A", 50)])
    ov = frame(spark, "user_predictions", [
        {"id": 1, "date": d("2024-03-01"), "restaurant": "A", "total_gross": dec(130), "created_at": ts("2024-02-28 10:00")},
        {"id": 2, "date": d("2024-03-01"), "restaurant": "A", "total_gross": dec(118), "created_at": ts("2024-02-29 10:00")},
        {"id": 3, "date": d("2024-03-02"), "restaurant": "A", "total_gross": None, "created_at": ts("2024-03-01 10:00")},
        {"id": 4, "date": d("2024-03-03"), "restaurant": "A", "total_gross": dec(70), "created_at": ts("2024-03-02 10:00")}])
    (r,) = A_.override_effect(ov, f, s).collect()
    # Day 1: sales 120, forecast 90 (error 30), override 118 (error 2). Day 2: no usable override, error 0.
    # Day 3: forecast 100 (error 20), override 70 (error 10). Day 4 has no forecast.
    assert (r.days, r.overridden_days) == (3, 2)
    assert (r.forecast_abs_error, r.effective_abs_error, r.error_reduction) == (dec(50), dec(12), dec(38))
    assert abs(r.reduction_pct - 76.0) < 1e-9


def test_hourly_forecast_error_uses_latest_version_per_hour(spark):
    from prognos.plans import accuracy as A_
    hourly = frame(spark, "predictions_by_hour", [
        {"id": 1, "date": d("2024-03-01"), "hour": 12, "restaurant": "A", "total_gross": dec(50),
         "created_at": ts("2024-02-28 03:00")},
        # Two versions tied on the latest issue time: the higher id wins.
        {"id": 2, "date": d("2024-03-01"), "hour": 12, "restaurant": "A", "total_gross": dec(70),
         "created_at": ts("2024-02-29 03:00")},
        {"id": 3, "date": d("2024-03-01"), "hour": 12, "restaurant": "A", "total_gross": dec(90),
         "created_at": ts("2024-02-29 03:00")},
        {"id": 4, "date": d("2024-03-02"), "hour": 12, "restaurant": "A", "total_gross": dec(40),
         "created_at": ts("2024-03-01 03:00")},
        {"id": 5, "date": d("2024-03-01"), "hour": 13, "restaurant": "A", "total_gross": None,
         "created_at": ts("2024-02-29 03:00")},
        {"id": 6, "date": d("2024-03-01"), "hour": 14, "restaurant": "A", "total_gross": dec(10),
         "created_at": ts("2024-02-29 03:00")}])
    s = frame(spark, "sales_data", [
        {"gastronomic_day": d(day), "restaurant": "A", "hour": h, "total_net": dec(n), "loaded_at": ts("2024-03-03")}
        for day, h, n in [("2024-03-01", 12, 60), ("2024-03-01", 12, 20), ("2024-03-02", 12, 50),
                          ("2024-03-01", 13, 30), ("2024-03-01", 14, 5), ("2024-03-01", 14, -5)]])
    got = {r.hour: r for r in A_.hourly_forecast_error(s, hourly).collect()}
    assert sorted(got) == [12, 14]
    # Hour 12: day 1 sales 80 against 90, day 2 sales 50 against 40.
    h12 = got[12]
    assert (h12.days, h12.sales, h12.forecast, h12.abs_error, h12.bias) == (2, dec(130), dec(130), dec(20), dec(0))
    assert abs(h12.wape_pct - 20 / 130 * 100) < 1e-9
    # Hour 14: sales net to zero, so there is no relative error.
    assert (got[14].abs_error, got[14].wape_pct, got[14].bias) == (dec(10), None, dec(10))
