"""The allow-list has one plan at every length."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from prognos.operators.sites import SiteList
from prognos.plans import reports as R
from prognos.settings import RunSettings
from prognos.sources import load_tables


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def reports(t, sites, as_of):
    return {
        "changes": R.opening_hours_changes(t["opening_hours"], t["opening_hours_baseline"], t["restaurants"], sites),
        "unusual": R.unusual_forecasts(t["predictions"], sites, as_of),
        "drift": R.forecast_drift(t["predictions"], sites, as_of),
        "trailing": R.trailing_sales_vs_forecast(t["sales_data"], t["predictions"], sites),
        "overrides": R.recent_overrides(t["user_predictions"], sites, as_of),
        "mtd": R.month_to_date_error(t["sales_data"], t["predictions"], sites, as_of),
    }


def test_a_long_list_gives_the_same_rows_and_bounds(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = load_tables(spark, sf001)
    as_of = RunSettings().as_of
    monitored = t["monitored_restaurants"]
    # 2,000 more names that match no site, after all others in order.
    unknown = spark.range(2000).select((F.col("id") + 1000).cast("int").alias("site_pos"),
                                       F.concat(F.lit("Kvern "), F.col("id").cast("string")).alias("restaurant"))
    short, long = SiteList(monitored), SiteList(monitored.unionByName(unknown))
    a, b = reports(t, short, as_of), reports(t, long, as_of)
    for name in a:
        if name != "drift":  # that report has a row for each listed site, known or not
            assert bag(a[name]) == bag(b[name]), name
    plan = b["trailing"]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"GreaterThanOrEqual\(gastronomic_day,\d{4}-\d\d-\d\d\)", plan)
    assert re.search(r"LessThanOrEqual\(date,\d{4}-\d\d-\d\d\)", plan)


def test_an_empty_list_keeps_nothing(spark, sf0001):
    t = load_tables(spark, sf0001)
    sites = SiteList(t["monitored_restaurants"].limit(0))
    assert sites.keep(t["predictions"]).count() == 0
    assert R.trailing_sales_vs_forecast(t["sales_data"], t["predictions"], sites).count() == 0
