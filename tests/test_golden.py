"""A hand-worked case covering every report: ties, exact thresholds, NULLs,
zero first versions, excluded and unknown sites."""

from __future__ import annotations

import datetime as dt

import pytest

from prognos.operators.sites import SiteList
from prognos.plans import digest as D
from prognos.plans import reports as R
from prognos.schemas import FEEDS
from prognos.settings import RunSettings
from tests.frames import d, dec, tables, ts

AS_OF = dt.datetime(2024, 3, 10, 4, 15)
SETTINGS = RunSettings(as_of=AS_OF, exclude=("X",))

FORECASTS = [
    (1, "2024-03-08", "A", 90, "2024-03-06 03:00", None),
    (2, "2024-03-08", "A", 125, "2024-03-07 03:00", 38.89),
    (3, "2024-03-09", "A", 160, "2024-03-08 03:00", None),
    (4, "2024-03-07", "A", 40, "2024-03-06 03:00", None),
    (5, "2024-03-05", "B", 100, "2024-03-04 03:00", None),
    (6, "2024-03-05", "B", 50, "2024-03-04 03:00", None),
    (7, "2024-03-11", "A", 100, "2024-03-09 03:00", None),
    (8, "2024-03-11", "A", 160, "2024-03-10 03:00", 60),
    (9, "2024-03-24", "A", 200, "2024-03-09 03:00", None),
    (10, "2024-03-24", "A", 100, "2024-03-10 03:00", -50),
    (11, "2024-03-25", "A", 10, "2024-03-10 03:00", -75),
    (12, "2024-03-12", "B", 0, "2024-03-08 03:00", None),
    (13, "2024-03-12", "B", 30, "2024-03-09 03:00", None),
    (14, "2024-03-11", "X", 5, "2024-03-10 03:00", 99),
]


def hours(rid, dow, start, end, sdate="2024-01-01", edate=None, hid=None):
    return {"id": hid, "restaurant_id": rid, "day_of_week": dow, "start_hour": start, "end_hour": end,
            "start_date": d(sdate), "end_date": d(edate) if edate else None}


@pytest.fixture(scope="module")
def golden(spark):
    return tables(
        spark,
        predictions=[{"id": i, "date": d(day), "restaurant": r, "total_gross": dec(g), "created_at": ts(c),
                      "percentage_difference": dec(p)} for i, day, r, g, c, p in FORECASTS],
        sales_data=[{"gastronomic_day": d(day), "restaurant": r, "total_net": dec(n), "hour": 12,
                     "loaded_at": ts("2024-03-10 01:00")}
                    for day, r, n in [("2024-03-02", "A", 50), ("2024-03-08", "A", 60), ("2024-03-08", "A", 40),
                                      ("2024-03-09", "A", 200), ("2024-03-05", "B", 80), ("2024-03-09", "Z", 10)]],
        predictions_by_hour=[{"id": i, "date": d("2024-03-11"), "hour": 12, "restaurant": r, "created_at": ts(c)}
                             for i, (r, c) in enumerate([("A", "2024-03-09 03:00"), ("B", "2024-03-10 03:45"),
                                                         ("Z", "2024-03-10 03:30")])],
        type_predictions=[{"id": 1, "date": d("2024-03-11"), "restaurant": None, "sales_type": "eat_in",
                           "created_at": ts("2024-03-10 03:00")}],
        user_predictions=[
            {"id": 1, "date": d("2024-03-15"), "restaurant": "A", "total_gross": dec(10), "comment": "on cutoff",
             "created_at": ts("2024-03-09 01:01:00")},
            {"id": 2, "date": d("2024-03-14"), "restaurant": "A", "total_gross": dec(20), "comment": "concert",
             "created_at": ts("2024-03-09 01:01:01")},
            {"id": 3, "date": d("2024-03-12"), "restaurant": "B", "total_gross": dec(30), "comment": None,
             "created_at": ts("2024-03-10 02:00:00")}],
        restaurants=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}, {"id": 3, "name": "C"}],
        monitored_restaurants=[{"site_pos": 1, "restaurant": "A"}, {"site_pos": 2, "restaurant": "B"},
                               {"site_pos": 3, "restaurant": "C"}],
        opening_hours_baseline=[hours(1, 1, 10, 22, hid=1), hours(1, 2, 10, 22, hid=2), hours(2, 1, 9, 21, hid=3)],
        opening_hours=[hours(1, 1, 10, 22, hid=1), hours(1, 1, 10, 22, hid=4),
                       hours(1, 2, 10, 23, hid=2), hours(1, 2, 10, 23, hid=5)],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_feed_freshness(golden):
    got = sorted(rows(R.feed_freshness({f: golden[t] for f, t in FEEDS}, SETTINGS.exclude)))
    assert got == [(1, "Z", None, d("2024-03-10"), None, None, None),
                   (2, "A", d("2024-03-10"), d("2024-03-09"), None, None, None),
                   (3, "B", d("2024-03-09"), d("2024-03-10"), None, None, None)]


def test_opening_hours_changes(golden):
    got = rows(R.opening_hours_changes(golden["opening_hours"], golden["opening_hours_baseline"],
                                       golden["restaurants"], SiteList(golden["monitored_restaurants"])))
    assert sorted(got) == [(10, 23, d("2024-01-01"), None, "A", 2)] * 2


def test_unusual_forecasts(golden):
    got = sorted(rows(R.unusual_forecasts(golden["predictions"], SiteList(golden["monitored_restaurants"]), AS_OF)))
    assert got == [(d("2024-03-11"), dec(160), ts("2024-03-10 03:00"), "A", dec(60)),
                   (d("2024-03-25"), dec(10), ts("2024-03-10 03:00"), "A", dec(-75))]


def test_forecast_drift(golden):
    got = sorted(rows(R.forecast_drift(golden["predictions"], SiteList(golden["monitored_restaurants"]), AS_OF)))
    assert got == [(1, d("2024-03-24"), "A", dec(200), dec(100), "-50.00"),
                   (2, d("2024-03-11"), "A", dec(100), dec(160), "60.00"),
                   (3, None, "A", None, None, "Increasing"),
                   (4, d("2024-03-12"), "B", dec(0), dec(30), None),
                   (5, None, "B", None, None, "No Data"),
                   (6, None, "C", None, None, "No Data")]


def test_trailing_sales_vs_forecast(golden):
    got = sorted(rows(R.trailing_sales_vs_forecast(golden["sales_data"], golden["predictions"],
                                                   SiteList(golden["monitored_restaurants"]))))
    assert got == [(1, d("2024-03-03"), d("2024-03-09"), "A", dec(300), dec(325), -8.33),
                   (2, d("2024-02-28"), d("2024-03-05"), "B", dec(80), dec(150), -87.5)]


def test_recent_overrides(golden):
    got = sorted(rows(R.recent_overrides(golden["user_predictions"], SiteList(golden["monitored_restaurants"]),
                                         AS_OF)))
    assert got == [(1, d("2024-03-12"), "B", dec(30), None, ts("2024-03-10 02:00:00")),
                   (2, d("2024-03-14"), "A", dec(20), "concert", ts("2024-03-09 01:01:01"))]


def test_month_to_date_error(golden):
    got = sorted(rows(R.month_to_date_error(golden["sales_data"], golden["predictions"],
                                            SiteList(golden["monitored_restaurants"]), AS_OF)), key=lambda r: r[4])
    assert got == [(d("2024-03-01"), d("2024-03-09"), dec(300), dec(285), "A", dec(22.5)),
                   (d("2024-03-01"), d("2024-03-09"), dec(160), dec(150), "B", dec(40))]


def test_digest_sections(golden):
    digest = D.daily_digest(golden, SETTINGS)
    counts = {r["section_no"]: r["n"] for r in digest.groupBy("section_no").count().withColumnRenamed("count", "n")
              .collect()}
    assert counts == {1: 2, 2: 2, 3: 3, 4: 2, 5: 2, 6: 2, 7: 6}
    assert digest.where("message IS NOT NULL").count() == 0
    assert digest.schema == D.DIGEST_SCHEMA or [f.name for f in digest.schema] == [f.name for f in D.DIGEST_SCHEMA]
