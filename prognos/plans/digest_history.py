"""The daily digest for many run days in one plan.

Instead of one Spark job per run day, every section carries a ``run_day``
column. A section whose rows do not depend on the run time (feed freshness,
opening-hours changes, the trailing comparison) is computed once and repeated
for each day. A time-dependent section fans each input row out only to the run
days whose window contains it, which is at most one month of days per row,
so the work grows with the data plus the number of days, never with their product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.functions import periods as P
from prognos.operators.ordering import with_serial
from prognos.operators.sites import SiteList
from prognos.operators.versions import latest_versions
from prognos.plans import reports as R
from prognos.plans.common import daily_sales
from prognos.plans.digest import SECTIONS, payload
from prognos.schemas import FEEDS
from prognos.settings import RunSettings


def _every_day(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    return df.withColumn("run_day", F.explode(F.sequence(P.date_lit(first), P.date_lit(last))))


def _days_between(lo, hi, first: dt.date, last: dt.date):
    """Run days in [lo, hi] clipped to [first, last]; empty when the range is empty."""
    a = F.greatest(lo, P.date_lit(first))
    b = F.least(hi, P.date_lit(last))
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<date>"))


def recent_overrides(overrides: DataFrame, sites: SiteList, run_time: dt.time, first: dt.date,
                     last: dt.date) -> DataFrame:
    """Overrides entered after 01:01 of the day before each run day."""
    offset = dt.timedelta(hours=1, minutes=1, seconds=run_time.second, microseconds=run_time.microsecond)
    # A row counts for run day T while T's cutoff, T - 1 day + offset, is before created_at.
    reach = Decimal(int((dt.timedelta(days=1) - offset).total_seconds() * 1_000_000) - 1) / Decimal(1_000_000)
    first_cut = dt.datetime.combine(first, dt.time()) - dt.timedelta(days=1) + offset
    rows = sites.with_position(sites.keep(overrides).where(F.col("created_at") > P.ts_lit(first_cut)))
    last_day = F.to_date(F.col("created_at") + F.make_dt_interval(secs=F.lit(reach)))
    rows = rows.withColumn("run_day", F.explode(_days_between(P.date_lit(first), last_day, first, last)))
    rows = rows.select("run_day", "id", "site_pos", "date", "restaurant",
                       F.col("total_gross").alias("user_prediction"), "comment", "created_at")
    out = with_serial(rows, ["run_day", "date", "site_pos"], [F.col("run_day"), F.col("date").asc_nulls_last(), F.col("site_pos")],
                      [F.col("created_at"), F.col("id")], restart_by=["run_day"])
    return out.select("run_day", "sn", "date", "restaurant", "user_prediction", "comment", "created_at")


def unusual_forecasts(forecasts: DataFrame, sites: SiteList, first: dt.date, last: dt.date,
                      threshold: float = 50.0) -> DataFrame:
    start, end = P.day_start(first), P.day_start(last) + dt.timedelta(days=1)
    rows = sites.keep(forecasts).where((F.col("created_at") >= P.ts_lit(start)) & (F.col("created_at") < P.ts_lit(end))
                                       & M.beyond("percentage_difference", threshold))
    return rows.select(F.to_date("created_at").alias("run_day"), "date", "total_gross", "created_at", "restaurant",
                       "percentage_difference")


def forecast_drift(forecasts: DataFrame, sites: SiteList, first: dt.date, last: dt.date,
                   horizon_days: int = 14) -> DataFrame:
    detail = R.drift_rows(sites.keep(forecasts), first + dt.timedelta(days=1),
                          last + dt.timedelta(days=horizon_days))
    detail = detail.withColumn("run_day", F.explode(_days_between(F.date_sub("date", horizon_days),
                                                                  F.date_sub("date", 1), first, last)))
    trends = (detail.groupBy("run_day", "restaurant")
              .agg(F.count("change").alias("changes"), F.sum("change").alias("change_sum")))
    grid = _every_day(sites.all_sites(), first, last).join(trends, ["run_day", "restaurant"], "left")
    summary = grid.select(
        "run_day", F.lit(None).cast("date").alias("date"), "restaurant",
        F.lit(None).cast("decimal(18,2)").alias("first_total_gross"),
        F.lit(None).cast("decimal(18,2)").alias("last_total_gross"),
        M.trend_label(F.when(F.col("changes") > 0, F.col("change_sum"))).alias("overall_percentage_change"),
        "site_pos")
    rows = sites.with_position(detail.select(
        "run_day", "date", "restaurant", "first_total_gross", "last_total_gross",
        M.as_text_2dp(F.col("change")).alias("overall_percentage_change")))
    out = with_serial(rows.unionByName(summary), ["run_day", "site_pos"], [F.col("run_day"), F.col("site_pos")],
                      [F.col("date").desc_nulls_last()], restart_by=["run_day"])
    return out.select("run_day", "sn", "date", "restaurant", "first_total_gross", "last_total_gross",
                      "overall_percentage_change")


def month_to_date_error(sales: DataFrame, forecasts: DataFrame, sites: SiteList, first: dt.date,
                        last: dt.date) -> DataFrame:
    """Per run day T the period is the first of T-1's month to T-1, so a sales
    day d belongs to the run days d+1 ... last_day(d)+1."""
    lo = (first - dt.timedelta(days=1)).replace(day=1)
    hi = last - dt.timedelta(days=1)
    period_sales = sites.keep(sales).where(F.col("gastronomic_day").between(P.date_lit(lo), P.date_lit(hi)))
    period_fc = sites.keep(forecasts).where(F.col("date").between(P.date_lit(lo), P.date_lit(hi)))
    pairs = R.usable_error_pairs(daily_sales(period_sales), latest_versions(period_fc))
    runs = _days_between(F.date_add("gastronomic_day", 1), F.date_add(F.last_day("gastronomic_day"), 1), first, last)
    per_run = (pairs.withColumn("run_day", F.explode(runs))
               .groupBy("run_day", "restaurant")
               .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"),
                    F.sum("forecast").cast("decimal(28,2)").alias("forecast"),
                    M.round_half_even(F.avg("error"), 2).cast("decimal(38,2)").alias("avg_abs_pct_diff")))
    prev = F.date_sub("run_day", 1)
    return per_run.select("run_day", F.trunc(prev, "month").alias("from_date"), prev.alias("to_date"),
                          "sales", "forecast", "restaurant", "avg_abs_pct_diff")


def _rows(section_no: int, name: str, report: DataFrame, sites: SiteList) -> DataFrame:
    """Digest rows of one section; ``report`` has ``run_day`` and the report's columns."""
    columns = [c for c in report.columns if c != "run_day"]
    if "sn" in report.columns:
        numbered = report.withColumn("row_no", F.col("sn"))
    else:
        positioned = sites.with_position(report)
        if name == "month_to_date_error":
            numbered = positioned.withColumn(
                "row_no", F.row_number().over(Window.partitionBy("run_day").orderBy("site_pos")))
        else:
            numbered = with_serial(positioned, ["run_day", "site_pos"], [F.col("run_day"), F.col("site_pos")],
                                   [F.col(c).asc_nulls_last() for c in columns], name="row_no",
                                   restart_by=["run_day"])
    return numbered.select(
        F.col("run_day").alias("run_date"), F.lit(section_no).cast("int").alias("section_no"),
        F.lit(name).alias("section"), F.col("row_no").cast("bigint").alias("row_no"), "restaurant",
        payload(report.select(*columns)).alias("payload"), F.lit(None).cast("string").alias("message"))


def digest_over_days(tables: Mapping[str, DataFrame], settings: RunSettings, days: Sequence[dt.date]) -> DataFrame:
    """The digest of every run day in ``days``, each computed with as_of = day + the run's time of day."""
    first, last = min(days), max(days)
    sites = SiteList(tables["monitored_restaurants"])
    run_time = settings.as_of.time()
    static = {
        "feed_freshness": R.feed_freshness({feed: tables[t] for feed, t in FEEDS}, settings.exclude),
        "opening_hours_changes": R.opening_hours_changes(
            tables["opening_hours"], tables["opening_hours_baseline"], tables["restaurants"], sites),
        "trailing_sales_vs_forecast": R.trailing_sales_vs_forecast(tables["sales_data"], tables["predictions"], sites),
    }
    reports = {name: _every_day(df, first, last) for name, df in static.items()}
    reports["recent_overrides"] = recent_overrides(tables["user_predictions"], sites, run_time, first, last)
    reports["unusual_forecasts"] = unusual_forecasts(tables["predictions"], sites, first, last)
    reports["forecast_drift"] = forecast_drift(tables["predictions"], sites, first, last)
    reports["month_to_date_error"] = month_to_date_error(tables["sales_data"], tables["predictions"], sites,
                                                         first, last)
    wanted = [d.isoformat() for d in days]
    parts = [_rows(no, name, reports[name], sites) for no, name, _ in SECTIONS]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("run_date").cast("string").isin(wanted))
    spark = rows.sparkSession
    messages = spark.createDataFrame([(no, name, msg) for no, name, msg in SECTIONS if msg],
                                     "section_no int, section string, message string")
    grid = _every_day(messages, first, last).withColumnRenamed("run_day", "run_date") \
        .where(F.col("run_date").cast("string").isin(wanted))
    present = rows.select("run_date", "section_no").distinct()
    placeholders = grid.join(present, ["run_date", "section_no"], "left_anti").select(
        "run_date", "section_no", "section", F.lit(0).cast("bigint").alias("row_no"),
        F.lit(None).cast("string").alias("restaurant"), F.lit(None).cast("string").alias("payload"), "message")
    return rows.unionByName(placeholders)
