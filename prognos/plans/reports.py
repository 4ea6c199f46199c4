"""The seven daily monitoring reports.

Each report is a pure function of source DataFrames and run parameters: no
I/O, no clock and no action besides bounded reads of at most one row per
monitored site (the size check of the site list, the trailing anchors).
Every report covers all sites in one plan, so the number of scans and Spark
jobs does not grow with the number of sites.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.functions import periods as P
from prognos.operators.compare import rows_missing_from
from prognos.operators.ordering import with_serial
from prognos.operators.sites import SiteList, not_excluded
from prognos.operators.versions import first_last, latest_versions
from prognos.plans.common import daily_sales

HOURS_TUPLE = ("start_hour", "end_hour", "start_date", "end_date", "restaurant", "day_of_week")


def feed_freshness(feeds: Mapping[str, DataFrame], exclude: Sequence[str]) -> DataFrame:
    """Calendar date of the newest version in each forecast feed, per site.

    ``feeds`` maps feed names to tables with ``restaurant`` and ``created_at``,
    in column order. Every non-NULL, non-excluded name seen in any feed gets a
    row; the allow-list is not used. Rows are numbered by the first non-NULL of
    the feeds' newest timestamps (in feed order, full timestamps), descending,
    sites with no timestamp at all first.

    Plan: each feed contributes its timestamp to its own column, then one
    aggregation with partial pre-aggregation computes all five maxima.
    """
    names = list(feeds)
    parts = []
    for name, df in feeds.items():
        parts.append(df.where(not_excluded("restaurant", exclude)).select(
            "restaurant",
            *[(F.col("created_at") if n == name else F.lit(None).cast("timestamp_ntz")).alias(f"_{n}")
              for n in names]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    latest = union.groupBy("restaurant").agg(*[F.max(f"_{n}").alias(f"_{n}") for n in names])
    key = F.coalesce(*[F.col(f"_{n}") for n in names])
    # One row per site: the numbering sees at most one row per feed site.
    sn = F.row_number().over(Window.orderBy(key.desc_nulls_first(), F.col("restaurant")))
    return latest.select(sn.cast("bigint").alias("sn"), "restaurant",
                         *[F.to_date(f"_{n}").alias(n) for n in names])


def opening_hours_changes(current: DataFrame, baseline: DataFrame, restaurants: DataFrame,
                          sites: SiteList) -> DataFrame:
    """Live opening-hours rows of monitored sites that the frozen baseline lacks.

    Both tables are resolved from ``restaurant_id`` to the account name (rows
    with an unknown id vanish) and restricted to monitored sites. A live row is
    reported when its whole tuple, NULL equal to NULL, is absent from the
    baseline; repeated live rows are all reported, deletions are not.
    """
    names = sites.keep(restaurants.select(F.col("id").alias("restaurant_id"),
                                          F.col("name").alias("restaurant")))

    def resolve(hours: DataFrame) -> DataFrame:
        return hours.join(names, "restaurant_id", "inner").select(*HOURS_TUPLE)

    return rows_missing_from(resolve(current), resolve(baseline), HOURS_TUPLE)


def unusual_forecasts(forecasts: DataFrame, sites: SiteList, as_of: dt.datetime,
                      threshold: float = 50.0) -> DataFrame:
    """Forecast versions of monitored sites issued on the run day whose stored
    change against the previous version lies strictly beyond ±threshold."""
    return (sites.keep(forecasts)
            .where(P.on_day("created_at", as_of.date()) & M.beyond("percentage_difference", threshold))
            .select("date", "total_gross", "created_at", "restaurant", "percentage_difference"))


def drift_rows(forecasts: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """First and last version of each key with a target date in the range, and
    the revision between them rounded half away from zero to 2 decimals."""
    detail = first_last(forecasts.where(F.col("date").between(P.date_lit(first_day), P.date_lit(last_day))),
                        count_col=None)
    change = M.round_half_up(M.pct_change("last_total_gross", "first_total_gross"), 2)
    return detail.withColumn("change", change.cast("decimal(38,2)"))


def trend_of(detail: DataFrame) -> DataFrame:
    """Per restaurant: number of non-NULL changes and the sign-exact trend label."""
    return (detail.groupBy("restaurant")
                  .agg(F.count("change").alias("changes"), F.sum("change").alias("change_sum")))


def forecast_drift(forecasts: DataFrame, sites: SiteList, as_of: dt.datetime,
                   horizon_days: int = 14) -> DataFrame:
    """First versus latest forecast for each of the next ``horizon_days`` days.

    One detail row per monitored site and target day, plus one summary row per
    monitored site (also without forecasts) whose last column is the trend of
    the mean of the rounded changes. ``sn`` runs by site position, then date
    descending, the summary last.
    """
    lo, hi = P.horizon(as_of, horizon_days)
    detail = drift_rows(sites.keep(forecasts), lo, hi)
    trends = sites.all_sites().join(trend_of(detail), "restaurant", "left")
    summary = trends.select(
        F.lit(None).cast("date").alias("date"), "restaurant",
        F.lit(None).cast("decimal(18,2)").alias("first_total_gross"),
        F.lit(None).cast("decimal(18,2)").alias("last_total_gross"),
        M.trend_label(F.when(F.col("changes") > 0, F.col("change_sum"))).alias("overall_percentage_change"),
        "site_pos")
    rows = sites.with_position(detail.select(
        "date", "restaurant", "first_total_gross", "last_total_gross",
        M.as_text_2dp(F.col("change")).alias("overall_percentage_change")))
    both = rows.unionByName(summary)
    out = with_serial(both, ["site_pos"], [F.col("site_pos").asc()], [F.col("date").desc_nulls_last()])
    return out.select("sn", "date", "restaurant", "first_total_gross", "last_total_gross",
                      "overall_percentage_change")


def trailing_sales_vs_forecast(sales: DataFrame, forecasts: DataFrame, sites: SiteList,
                               days: int = 7) -> DataFrame:
    """Net sales against latest forecasts over the ``days`` days ending on each
    site's own last sales day (the clock is not used).

    Both sides are summed independently, tied latest versions each count, and
    a site lacking either side gets no row. The percentage is relative to
    sales: positive means sales beat the forecast.
    """
    site_sales, site_fc = sites.keep(sales), sites.keep(forecasts)

    def last_days(of: DataFrame) -> DataFrame:
        return of.groupBy("restaurant").agg(F.max("gastronomic_day").alias("to_date")).where(F.col("to_date").isNotNull())

    # The windows' overall range, one row at any number of sites, bounds both fact
    # scans as literals; the join below then applies each site's own window. Every
    # site's last day lies in that range, so the whole history is read only here.
    first, last = last_days(site_sales).agg(F.min("to_date"), F.max("to_date")).first()
    lo, hi = (P.date_lit(d) if d else F.lit(None).cast("date")
              for d in (first and first - dt.timedelta(days=days - 1), last))
    site_sales = site_sales.where(F.col("gastronomic_day").between(lo, hi))
    site_fc = site_fc.where(F.col("date").between(lo, hi))
    anchors = last_days(site_sales).withColumn("from_date", F.date_sub("to_date", days - 1))
    in_window = F.col("day").between(F.col("from_date"), F.col("to_date"))
    sales_sum = (daily_sales(site_sales).withColumnRenamed("gastronomic_day", "day").join(anchors, "restaurant")
                 .where(in_window).groupBy("restaurant").agg(F.sum("sales").alias("sales")))
    window_fc = (site_fc.select("id", "restaurant", "date", "total_gross", "created_at")
                 .join(anchors, "restaurant").where(F.col("date").between(F.col("from_date"), F.col("to_date"))))
    fc_sum = (latest_versions(window_fc).groupBy("restaurant")
              .agg(F.sum("total_gross").alias("forecast")))
    joined = sites.with_position(anchors.join(sales_sum, "restaurant").join(fc_sum, "restaurant"))
    pct = M.round_double_half_even(M.pct_of(F.col("sales") - F.col("forecast"), "sales"), 2)
    sn = F.row_number().over(Window.orderBy("site_pos"))  # one row per monitored site
    return joined.select(sn.cast("bigint").alias("sn"), "from_date", "to_date", "restaurant",
                         F.col("sales").cast("decimal(28,2)").alias("sales"),
                         F.col("forecast").cast("decimal(28,2)").alias("forecast"),
                         pct.alias("percentage_change"))


def recent_overrides(overrides: DataFrame, sites: SiteList, as_of: dt.datetime) -> DataFrame:
    """Manual overrides of monitored sites entered after 01:01 yesterday.

    There is no upper bound and no deduplication. ``sn`` follows the target
    date (NULL last); equal dates are ordered by site position, entry time and id.
    """
    cutoff = P.override_cutoff(as_of)
    rows = sites.with_position(sites.keep(overrides).where(F.col("created_at") > P.ts_lit(cutoff)))
    rows = rows.select("id", "site_pos", "date", "restaurant",
                       F.col("total_gross").alias("user_prediction"), "comment", "created_at")
    out = with_serial(rows, ["date", "site_pos"], [F.col("date").asc_nulls_last(), F.col("site_pos")],
                      [F.col("created_at"), F.col("id")])
    return out.select("sn", "date", "restaurant", "user_prediction", "comment", "created_at")


def usable_error_pairs(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Daily sales paired with each latest version of the same site and day,
    keeping pairs with non-NULL sales and a non-NULL, non-zero forecast."""
    pairs = daily.join(latest.select("restaurant", F.col("date").alias("gastronomic_day"),
                                     F.col("total_gross").alias("forecast")),
                       ["restaurant", "gastronomic_day"], "inner")
    usable = pairs.where(F.col("sales").isNotNull() & F.col("forecast").isNotNull() & (F.col("forecast") != 0))
    return usable.withColumn("error", M.abs_pct_error("sales", "forecast"))


def month_to_date_error(sales: DataFrame, forecasts: DataFrame, sites: SiteList,
                        as_of: dt.datetime) -> DataFrame:
    """Month-to-date sales, latest forecasts and mean absolute daily error.

    The period runs from the first of yesterday's month to yesterday. A tied
    latest version repeats the day's sales. Days with NULL sales or a NULL or
    zero forecast are left out of the sums as well as the mean; the mean is
    unweighted and rounded half to even once, at the end.
    """
    lo, hi = P.month_to_date(as_of)
    period_sales = sites.keep(sales).where(F.col("gastronomic_day").between(P.date_lit(lo), P.date_lit(hi)))
    period_fc = sites.keep(forecasts).where(F.col("date").between(P.date_lit(lo), P.date_lit(hi)))
    pairs = usable_error_pairs(daily_sales(period_sales), latest_versions(period_fc))
    per_site = pairs.groupBy("restaurant").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"),
        F.sum("forecast").cast("decimal(28,2)").alias("forecast"),
        M.round_half_even(F.avg("error"), 2).cast("decimal(38,2)").alias("avg_abs_pct_diff"))
    return per_site.select(P.date_lit(lo).alias("from_date"), P.date_lit(hi).alias("to_date"),
                           "sales", "forecast", "restaurant", "avg_abs_pct_diff")
