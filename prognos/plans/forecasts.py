"""Queries over the versioned forecast table itself: current versions, version
history, revisions, unusual jumps and gaps in the forecast horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.functions import periods as P
from prognos.operators.sites import SiteList
from prognos.operators.versions import first_last, latest_single, latest_versions, version_history
from prognos.plans.reports import drift_rows, trend_of


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Every forecast row that is a latest version of its (restaurant, date) key."""
    return latest_versions(forecasts).select("id", "date", "restaurant", "total_gross", "created_at")


def latest_forecast_single(forecasts: DataFrame) -> DataFrame:
    """One current forecast per key; ties on the latest issue time go to the highest id."""
    return latest_single(forecasts)


def forecast_version_history(forecasts: DataFrame) -> DataFrame:
    """Every version numbered within its key, with the amount of the version before."""
    return version_history(forecasts).select("id", "restaurant", "date", "created_at", "total_gross",
                                             "version_no", "previous_total_gross", "versions")


def first_last_forecast(forecasts: DataFrame) -> DataFrame:
    """First and last amount per key and the overall revision between them, in percent."""
    fl = first_last(forecasts)
    revision = M.round_half_up(M.pct_change("last_total_gross", "first_total_gross"), 2)
    return fl.select("restaurant", "date", F.col("versions").cast("bigint").alias("versions"),
                     "first_total_gross", "last_total_gross", revision.cast("decimal(38,2)").alias("revision_pct"))


def unusual_forecast_history(forecasts: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Every version, at any time, whose stored change lies strictly beyond ±threshold."""
    return (forecasts.where(M.beyond("percentage_difference", threshold))
            .select("id", "restaurant", "date", "created_at", F.to_date("created_at").alias("issue_day"),
                    "total_gross", "percentage_difference"))


def unusual_forecast_counts(forecasts: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Per site and issue day: versions issued, unusual ones and ones without a stored change."""
    rows = forecasts.where(F.col("restaurant").isNotNull() & F.col("created_at").isNotNull())
    flag = M.beyond("percentage_difference", threshold)
    return (rows.groupBy("restaurant", F.to_date("created_at").alias("issue_day"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count(F.when(flag, F.lit(1))).alias("unusual"),
                 F.count(F.when(F.col("percentage_difference").isNull(), F.lit(1))).alias("missing_change")))


def drift_all_sites(forecasts: DataFrame, as_of: dt.datetime, horizon_days: int = 14) -> DataFrame:
    """The two-week drift report for every site that has forecasts, monitored or not."""
    lo, hi = P.horizon(as_of, horizon_days)
    named = forecasts.where(F.col("restaurant").isNotNull())
    detail = drift_rows(named, lo, hi)
    every_site = named.select("restaurant").distinct()
    trends = every_site.join(trend_of(detail), "restaurant", "left")
    summary = trends.select(
        F.lit(None).cast("date").alias("date"), "restaurant",
        F.lit(None).cast("decimal(18,2)").alias("first_total_gross"),
        F.lit(None).cast("decimal(18,2)").alias("last_total_gross"),
        M.trend_label(F.when(F.col("changes") > 0, F.col("change_sum"))).alias("change"))
    rows = detail.select("date", "restaurant", "first_total_gross", "last_total_gross",
                         M.as_text_2dp(F.col("change")).alias("change"))
    return rows.unionByName(summary)


def run_days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def drift_trend_history(forecasts: DataFrame, sites: SiteList, first_run: dt.date, last_run: dt.date,
                        horizon_days: int = 14) -> DataFrame:
    """Trend label of each monitored site for every run day in [first_run, last_run].

    First and last versions of a key do not depend on the run day, so they are
    computed once for all target dates any run day can see. Each key is then
    fanned out to the (at most ``horizon_days``) run days whose horizon holds
    it, and the per-run aggregation is one grouped aggregate.
    """
    lo = first_run + dt.timedelta(days=1)
    hi = last_run + dt.timedelta(days=horizon_days)
    detail = drift_rows(sites.keep(forecasts), lo, hi)
    first_day, last_day = P.date_lit(first_run), P.date_lit(last_run)
    runs = F.sequence(F.greatest(F.date_sub("date", horizon_days), first_day),
                      F.least(F.date_sub("date", 1), last_day))
    per_run = (detail.select("restaurant", "change", F.explode(runs).alias("run_day"))
               .groupBy("run_day", "restaurant")
               .agg(F.count(F.lit(1)).alias("days"), F.count("change").alias("changes"),
                    F.sum("change").alias("change_sum")))
    grid = sites.all_sites().select("restaurant", F.explode(F.sequence(first_day, last_day)).alias("run_day"))
    full = grid.join(per_run, ["run_day", "restaurant"], "left")
    return full.select("run_day", "restaurant",
                       F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"),
                       # A decimal mean would keep six places only.
                       (F.col("change_sum").cast("double") / F.nullif("changes", F.lit(0))).alias("mean_change"),
                       M.trend_label(F.when(F.col("changes") > 0, F.col("change_sum"))).alias("trend"))


def horizon_coverage_gaps(forecasts: DataFrame, sites: SiteList, as_of: dt.datetime,
                          horizon_days: int = 14) -> DataFrame:
    """Target days of the coming horizon for which a monitored site has no version at all."""
    lo, hi = P.horizon(as_of, horizon_days)
    grid = sites.all_sites().select("restaurant", "site_pos",
                                    F.explode(F.sequence(P.date_lit(lo), P.date_lit(hi))).alias("date"))
    present = (sites.keep(forecasts).where(F.col("date").between(P.date_lit(lo), P.date_lit(hi)))
               .select("restaurant", "date").distinct())
    return grid.join(present, ["restaurant", "date"], "left_anti").select("restaurant", "site_pos", "date")
