"""Properties that hold for any input: order and partitioning do not matter,
a table compared with itself has no changes, every monitored site gets one
drift summary, and an older forecast version changes no latest-version report."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prognos.operators.compare import rows_missing_from
from prognos.operators.sites import SiteList
from prognos.plans import reports as R
from tests.frames import dec, frame

AS_OF = dt.datetime(2024, 3, 10, 4, 15)
SITES = ["A", "B", "C"]

version = st.tuples(
    st.sampled_from(SITES + ["Z"]),
    st.integers(min_value=-3, max_value=16),                           # target day offset from the run day
    st.one_of(st.none(), st.integers(min_value=0, max_value=500)),     # amount, sometimes NULL or 0
    st.one_of(st.none(), st.integers(min_value=0, max_value=20)),      # issue time in hours before the run
)
sale = st.tuples(st.sampled_from(SITES + ["Z"]), st.integers(min_value=-20, max_value=-1),
                 st.one_of(st.none(), st.integers(min_value=-50, max_value=500)))

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def forecasts(spark, rows, partitions=1):
    data = [{"id": i, "restaurant": r, "date": AS_OF.date() + dt.timedelta(days=day), "total_gross": dec(g),
             "created_at": None if h is None else AS_OF - dt.timedelta(hours=h)}
            for i, (r, day, g, h) in enumerate(rows)]
    return frame(spark, "predictions", data).repartition(partitions)


def sales(spark, rows, partitions=1):
    data = [{"restaurant": r, "gastronomic_day": AS_OF.date() + dt.timedelta(days=day), "total_net": dec(n),
             "hour": 12, "loaded_at": AS_OF} for r, day, n in rows]
    return frame(spark, "sales_data", data).repartition(partitions)


def sites(spark):
    return SiteList(frame(spark, "monitored_restaurants", [{"site_pos": i + 1, "restaurant": n}
                                                           for i, n in enumerate(SITES)]))


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


@SLOW
@given(st.lists(version, max_size=25), st.lists(sale, max_size=25))
def test_order_and_partitioning_do_not_matter(spark, fc_rows, sale_rows):
    s = sites(spark)
    a = R.month_to_date_error(sales(spark, sale_rows), forecasts(spark, fc_rows), s, AS_OF)
    b = R.month_to_date_error(sales(spark, sale_rows[::-1], 3), forecasts(spark, fc_rows[::-1], 4), s, AS_OF)
    assert bag(a) == bag(b)
    c = R.trailing_sales_vs_forecast(sales(spark, sale_rows), forecasts(spark, fc_rows), s)
    d = R.trailing_sales_vs_forecast(sales(spark, sale_rows[::-1], 3), forecasts(spark, fc_rows[::-1], 4), s)
    assert bag(c) == bag(d)


@SLOW
@given(st.lists(version, max_size=25))
def test_one_drift_summary_per_monitored_site(spark, fc_rows):
    out = R.forecast_drift(forecasts(spark, fc_rows, 2), sites(spark), AS_OF)
    summaries = [r["restaurant"] for r in out.where(F.col("date").isNull()).collect()]
    assert sorted(summaries) == SITES
    assert sorted(r["sn"] for r in out.collect()) == list(range(1, out.count() + 1))


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(8, 9))),
                max_size=15))
def test_table_compared_with_itself_has_no_changes(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    assert rows_missing_from(df, df, ["a", "b"]).count() == 0


@SLOW
@given(st.lists(version, max_size=25), st.lists(sale, max_size=25))
def test_an_older_version_changes_no_latest_report(spark, fc_rows, sale_rows):
    s = sites(spark)
    fc = forecasts(spark, fc_rows)
    # A version issued before every other one, for every key.
    older = fc.where(F.col("created_at").isNotNull()).select(
        (F.col("id") + 1000).alias("id"), "date", "restaurant", F.lit(None).cast("decimal(18,2)").alias("total_gross"),
        F.lit("2000-01-01 00:00:00").cast("timestamp_ntz").alias("created_at"),
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("percentage_difference", "decimal(18,2)"), ("company", "string"), ("parent_restaurant", "string")]])
    more = fc.unionByName(older)
    sl = sales(spark, sale_rows)
    assert bag(R.month_to_date_error(sl, fc, s, AS_OF)) == bag(R.month_to_date_error(sl, more, s, AS_OF))
    assert bag(R.trailing_sales_vs_forecast(sl, fc, s)) == bag(R.trailing_sales_vs_forecast(sl, more, s))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.integers(0, 12))), max_size=20))
def test_feed_gap_days_equal_a_brute_force_calendar(spark, runs):
    from prognos.plans.feeds import feed_gap_days
    from prognos.schemas import FEEDS
    base = dt.datetime(2024, 3, 1, 3, 0)
    daily = frame(spark, "predictions", [
        {"id": i, "date": dt.date(2024, 4, 1), "restaurant": r,
         "created_at": None if day is None else base + dt.timedelta(days=day, minutes=i)}
        for i, (r, day) in enumerate(runs)])
    empty = {feed: frame(spark, table, []) for feed, table in FEEDS if feed != "daily"}
    got = sorted((r.restaurant, r.missing_day) for r in feed_gap_days({"daily": daily, **empty}).collect())
    expected = []
    for site in ("A", "B"):
        days = {base.date() + dt.timedelta(days=day) for r, day in runs if r == site and day is not None}
        if days:
            span = (max(days) - min(days)).days + 1
            expected += [(site, min(days) + dt.timedelta(days=k)) for k in range(span)
                         if min(days) + dt.timedelta(days=k) not in days]
    assert got == sorted(expected)
