"""Plan shape: built-in operators only, filters in the scans, trimmed shuffles."""

from __future__ import annotations

import pytest

from prognos import jobs

REPORTS = ["feed_freshness", "opening_hours_changes", "unusual_forecasts", "forecast_drift",
           "trailing_sales_vs_forecast", "recent_overrides", "month_to_date_error", "override_vs_forecast",
           "rolling_sales_vs_forecast", "drift_trend_history", "daily_forecast_error", "feed_gap_days",
           "override_effect", "hourly_forecast_error"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = physical(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_date_bounds_and_site_list_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical(jobs.month_to_date_error(spark, sf001))
    assert "GreaterThanOrEqual(gastronomic_day,2026-11-01)" in plan
    assert "LessThanOrEqual(date,2026-11-29)" in plan
    assert "GreaterThanOrEqual(restaurant," in plan and "LessThanOrEqual(restaurant," in plan


def test_trailing_window_bounds_reach_both_fact_scans(spark, sf001):
    import re
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical(jobs.trailing_sales_vs_forecast(spark, sf001))
    assert re.search(r"GreaterThanOrEqual\(gastronomic_day,\d{4}-\d\d-\d\d\)", plan)
    assert re.search(r"LessThanOrEqual\(date,\d{4}-\d\d-\d\d\)", plan)


def test_threshold_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical(jobs.unusual_forecasts(spark, sf001))
    assert "Or(GreaterThan(percentage_difference,50.00),LessThan(percentage_difference,-50.00))" in plan


def test_latest_version_is_trimmed_before_the_shuffle(spark, sf001):
    plan = physical(jobs.latest_forecast(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_daily_sales_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = physical(jobs.daily_sales_totals(spark, sf001))
    assert "partial_sum" in plan
