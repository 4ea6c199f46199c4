"""Hour-bucketed version numbering and as-of matching equal their plain,
single-window forms on random data with many versions in the same hour."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from prognos.operators.versions import version_history
from prognos.plans.accuracy import override_vs_forecast
from tests.frames import dec, frame

BASE = dt.datetime(2024, 3, 1, 3, 0)
# Issue times in minutes after BASE: few distinct values, so equal times and shared hours are common.
minute = st.one_of(st.none(), st.sampled_from([0, 1, 30, 59, 60, 61, 125, 1440, 1441]))
versions = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([1, 2]), minute,
                              st.one_of(st.none(), st.integers(0, 9))), max_size=30)
entries = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([1, 2]),
                             st.sampled_from([0, 1, 30, 60, 61, 200, 1441, 3000])), max_size=10)
SLOW = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def forecast_rows(spark, rows):
    return frame(spark, "predictions", [
        {"id": i, "restaurant": r, "date": dt.date(2024, 3, 10 + d), "total_gross": dec(g),
         "created_at": None if m is None else BASE + dt.timedelta(minutes=m)} for i, (r, d, m, g) in enumerate(rows)])


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


@SLOW
@given(versions)
def test_bucketed_history_equals_one_window(spark, rows):
    fc = forecast_rows(spark, rows).repartition(3)
    w = Window.partitionBy("restaurant", "date").orderBy(F.col("created_at").asc_nulls_last(), "id")
    plain = fc.select("id", "restaurant", "date", "created_at", "total_gross",
                      F.row_number().over(w).cast("bigint").alias("version_no"),
                      F.lag("total_gross").over(w).alias("previous_total_gross"),
                      F.count(F.lit(1)).over(Window.partitionBy("restaurant", "date")).cast("bigint").alias("versions"))
    got = version_history(fc).select(*plain.columns)
    assert bag(got) == bag(plain)


@SLOW
@given(versions, entries)
def test_bucketed_as_of_match_equals_pairwise(spark, rows, ov_rows):
    fc = forecast_rows(spark, rows)
    ov = frame(spark, "user_predictions", [
        {"id": 100 + i, "restaurant": r, "date": dt.date(2024, 3, 10 + d), "total_gross": dec(5),
         "created_at": BASE + dt.timedelta(minutes=m)} for i, (r, d, m) in enumerate(ov_rows)])
    got = override_vs_forecast(ov, fc).select("override_id", "forecast_id")
    # Plain form, fine for a handful of rows: all earlier-or-equal versions, keep the latest.
    pairs = ov.alias("o").join(fc.alias("f"), (F.col("o.restaurant") == F.col("f.restaurant"))
                               & (F.col("o.date") == F.col("f.date"))
                               & (F.col("f.created_at") <= F.col("o.created_at")), "left")
    best = pairs.groupBy(F.col("o.id").alias("override_id")).agg(
        F.max_by(F.col("f.id"), F.struct(F.col("f.created_at"), F.col("f.id"))).alias("forecast_id"))
    assert bag(got) == bag(best)


# Entry times in milliseconds after BASE, clustered around bucket edges (61 s wide for a 60 s limit).
entry_ms = st.one_of(st.none(), st.sampled_from([0, 500, 59_999, 60_000, 60_999, 61_000, 61_001, 121_999, 122_000,
                                                 122_001, 181_500, 183_000, 400_000]))
submissions = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.one_of(st.none(), st.sampled_from([5, 6])),
                                 st.one_of(st.none(), st.sampled_from(["x", "y"])), entry_ms), max_size=25)


@SLOW
@given(submissions)
def test_bucketed_double_submissions_equal_one_window(spark, rows):
    from prognos.plans.quality import double_override_submissions
    ov = frame(spark, "user_predictions", [
        {"id": i, "restaurant": r, "date": dt.date(2024, 3, 10), "total_gross": dec(g), "comment": c,
         "created_at": None if ms is None else BASE + dt.timedelta(milliseconds=ms)}
        for i, (r, g, c, ms) in enumerate(rows)]).repartition(3)
    content = ["restaurant", "date", "total_gross", "comment"]
    w = Window.partitionBy(*content).orderBy("created_at", "id")
    prev = ov.select(*content, "id", "created_at", F.lag("id").over(w).alias("previous_id"),
                     F.lag("created_at").over(w).alias("previous_created_at"))
    gap = F.timestamp_diff("SECOND", F.col("previous_created_at"), F.col("created_at"))
    plain = prev.where(F.col("previous_id").isNotNull() & (gap <= 60)).select("id", "previous_id")
    assert bag(double_override_submissions(ov).select("id", "previous_id")) == bag(plain)
