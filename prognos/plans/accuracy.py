"""How good the forecasts and the manual overrides are against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.operators.versions import first_last, issue_bucket, latest_single, latest_versions
from prognos.plans.common import daily_sales
from prognos.plans.reports import usable_error_pairs


def named_daily_sales(sales: DataFrame) -> DataFrame:
    return daily_sales(sales.where(F.col("restaurant").isNotNull()))


def daily_forecast_error(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each latest version beside the day's net sales and its absolute error in percent."""
    daily = named_daily_sales(sales)
    latest = latest_versions(forecasts).select(
        "restaurant", F.col("date").alias("gastronomic_day"), F.col("id").alias("forecast_id"),
        F.col("total_gross").alias("forecast"))
    pairs = daily.join(latest, ["restaurant", "gastronomic_day"], "inner")
    return pairs.select("restaurant", F.col("gastronomic_day").alias("day"), "forecast_id",
                        F.col("sales").cast("decimal(28,2)").alias("sales"), "forecast",
                        M.abs_pct_error("sales", "forecast").cast("double").alias("abs_pct_error"))


def monthly_error_history(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The month-to-date error report for every site and calendar month of history."""
    pairs = usable_error_pairs(named_daily_sales(sales), latest_versions(forecasts))
    lo, hi = F.trunc("gastronomic_day", "month"), F.last_day("gastronomic_day")
    return (pairs.groupBy("restaurant", lo.alias("from_date"), hi.alias("to_date"))
            .agg(F.sum("sales").cast("decimal(28,2)").alias("sales"),
                 F.sum("forecast").cast("decimal(28,2)").alias("forecast"),
                 M.round_half_even(F.avg("error"), 2).cast("decimal(38,2)").alias("avg_abs_pct_diff"),
                 F.count(F.lit(1)).alias("days")))


def rolling_sales_vs_forecast(sales: DataFrame, forecasts: DataFrame, days: int = 7) -> DataFrame:
    """The trailing sales-versus-forecast comparison ending on every sales day of every site.

    Sales and latest forecasts are first reduced to one row per site and day;
    a range window over those daily rows then sums the ``days``-day window.
    The window holds one row per calendar day of a site, so its size is
    bounded by the length of the history, not by the number of batches.
    """
    daily = named_daily_sales(sales).select("restaurant", F.col("gastronomic_day").alias("day"), "sales",
                                            F.lit(True).alias("has_sales"))
    fc = (latest_versions(forecasts.where(F.col("restaurant").isNotNull()))
          .groupBy("restaurant", F.col("date").alias("day"))
          .agg(F.sum("total_gross").alias("forecast"), F.count(F.lit(1)).alias("versions")))
    both = daily.join(fc, ["restaurant", "day"], "full")
    w = (Window.partitionBy("restaurant").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    rolled = both.select("restaurant", "day", "has_sales",
                         F.sum("sales").over(w).alias("sales"),
                         F.sum("forecast").over(w).alias("forecast"),
                         F.sum("versions").over(w).alias("versions"))
    kept = rolled.where(F.col("has_sales") & (F.col("versions") > 0))
    pct = M.round_double_half_even(M.pct_of(F.col("sales") - F.col("forecast"), "sales"), 2)
    return kept.select("restaurant", F.date_sub("day", days - 1).alias("from_date"), F.col("day").alias("to_date"),
                       F.col("sales").cast("decimal(28,2)").alias("sales"),
                       F.col("forecast").cast("decimal(28,2)").alias("forecast"),
                       pct.alias("percentage_change"))


def forecast_error_by_lead_time(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Mean absolute and signed error of all versions by days between issue and target day."""
    daily = named_daily_sales(sales).where(F.col("sales").isNotNull())
    versions = forecasts.where(F.col("created_at").isNotNull() & F.col("total_gross").isNotNull()
                               & (F.col("total_gross") != 0))
    pairs = versions.join(daily.withColumnRenamed("gastronomic_day", "date"), ["restaurant", "date"], "inner")
    signed = M.pct_change("sales", "total_gross").cast("double")
    lead = F.datediff(F.col("date"), F.to_date("created_at")).cast("int")
    return (pairs.groupBy("restaurant", lead.alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.avg(F.abs(signed)).alias("mean_abs_pct_error"),
                 F.avg(signed).alias("mean_pct_bias")))


def first_vs_last_forecast_error(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per site: mean error of the first and of the last version of each day with sales."""
    daily = named_daily_sales(sales).withColumnRenamed("gastronomic_day", "date")
    fl = first_last(forecasts, first_col="first", last_col="last", count_col=None)
    days = daily.join(fl, ["restaurant", "date"], "inner").where(
        F.col("sales").isNotNull() & F.col("first").isNotNull() & F.col("last").isNotNull()
        & (F.col("first") != 0) & (F.col("last") != 0))
    first_err = M.abs_pct_error("sales", "first").cast("double")
    last_err = M.abs_pct_error("sales", "last").cast("double")
    scored = days.select("restaurant", first_err.alias("fe"), last_err.alias("le"))
    return (scored.groupBy("restaurant")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("fe").alias("first_error"), F.avg("le").alias("last_error"),
                 F.count(F.when(F.col("le") < F.col("fe"), F.lit(1))).alias("improved_days")))


def latest_override(overrides: DataFrame) -> DataFrame:
    """The most recently entered override per site and target day (ties: highest id)."""
    pick = F.max_by(F.struct("id", "total_gross", "comment", "created_at"), F.struct("created_at", "id"))
    out = overrides.groupBy("restaurant", "date").agg(pick.alias("_p"), F.count(F.lit(1)).alias("entries"))
    return out.select("restaurant", "date", "_p.id", "_p.total_gross", "_p.comment", "_p.created_at", "entries")


def override_vs_forecast(overrides: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each override beside the forecast version that was current when it was entered.

    An as-of match without forming pairs, split so that no task sorts all
    versions of a key:

    * Only forecast keys that have overrides take part.
    * Within one issue hour of a key, overrides and forecast versions are
      interleaved by time (a version issued at the very moment of the override
      counts) and each override takes the last version seen so far.
    * For versions of earlier hours, each hour is first reduced to its last
      version; one ordered pass over these rows, one per hour, gives the last
      version before each hour, which all overrides of the hour then share.

    The same-hour match wins, as it is later than anything of an earlier hour.
    """
    keys = ["restaurant", "date"]
    fc_struct = F.struct(F.col("id").alias("forecast_id"), F.col("total_gross").alias("forecast"),
                         F.col("created_at").alias("forecast_created_at"))
    ov_struct = F.struct(F.col("id").alias("override_id"), F.col("total_gross").alias("override"),
                         F.col("created_at").alias("override_created_at"))
    wanted = overrides.select(*keys).distinct()
    fc = forecasts.where(F.col("created_at").isNotNull()).join(wanted, keys, "left_semi")
    when = [*keys, issue_bucket().alias("_bucket"), F.col("created_at").alias("t"), F.col("id").alias("seq")]
    timeline = fc.select(*when, fc_struct.alias("fc")).unionByName(
        overrides.select(*when, ov_struct.alias("ov")), allowMissingColumns=True)

    hour = (Window.partitionBy(*keys, "_bucket").orderBy("t", F.col("ov").isNotNull(), "seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_hour = timeline.withColumn("_same", F.last("fc", ignorenulls=True).over(hour)).where(F.col("ov").isNotNull())

    issued = F.when(F.col("fc").isNotNull(), F.struct("t", "seq"))
    hours = timeline.groupBy(*keys, "_bucket").agg(F.max_by("fc", issued).alias("fc"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*keys, "_bucket", F.last("fc", ignorenulls=True).over(before).alias("_earlier"))

    matched = (same_hour.join(earlier, [*keys, "_bucket"], "left")
               .select(*keys, "ov.*", F.coalesce("_same", "_earlier").alias("current")))
    gap = M.round_half_up(M.pct_change("override", "current.forecast"), 2).cast("decimal(38,2)")
    return matched.select("override_id", "restaurant", "date", "override", "override_created_at",
                          F.col("current.forecast_id").alias("forecast_id"),
                          F.col("current.forecast").alias("forecast"),
                          F.col("current.forecast_created_at").alias("forecast_created_at"),
                          gap.alias("gap_pct"))


def override_accuracy(overrides: DataFrame, forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Per site: errors of the latest override and the latest forecast against sales."""
    daily = daily_sales(sales).withColumnRenamed("gastronomic_day", "date")
    ov = latest_override(overrides).select("restaurant", "date", F.col("total_gross").alias("ov"))
    fc = latest_single(forecasts, ties_col=None).select("restaurant", "date", F.col("total_gross").alias("fc"))
    keys = daily.join(ov, ["restaurant", "date"]).join(fc, ["restaurant", "date"]).where(
        F.col("sales").isNotNull() & F.col("ov").isNotNull() & F.col("fc").isNotNull()
        & (F.col("ov") != 0) & (F.col("fc") != 0))
    scored = keys.select("restaurant", M.abs_pct_error("sales", "ov").cast("double").alias("oe"),
                         M.abs_pct_error("sales", "fc").cast("double").alias("fe"))
    return (scored.groupBy("restaurant")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("oe").alias("override_error"),
                 F.avg("fe").alias("forecast_error"),
                 F.count(F.when(F.col("oe") < F.col("fe"), F.lit(1))).alias("override_better")))


def override_effect(overrides: DataFrame, forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Per site and month: how much closer to sales the forecast would have been
    had the latest override of each day replaced it.

    A day counts when it has non-NULL net sales and a latest forecast with an
    amount (versions tied on the latest issue time: highest id). The effective
    forecast is the amount of the day's latest override where that has one, else
    the forecast. Errors are absolute amounts, so both are measured against the
    same sales on the same scale; ``reduction_pct`` is the share of the
    forecast's error the overrides removed (negative when they made it worse).
    """
    keys = ["restaurant", "date"]
    daily = (named_daily_sales(sales).where(F.col("sales").isNotNull())
             .withColumnRenamed("gastronomic_day", "date"))
    fc = (latest_single(forecasts, ties_col=None).where(F.col("total_gross").isNotNull())
          .select(*keys, F.col("total_gross").alias("forecast")))
    ov = (latest_override(overrides).where(F.col("total_gross").isNotNull())
          .select(*keys, F.col("total_gross").alias("override")))
    days = daily.join(fc, keys).join(ov, keys, "left")
    scored = days.select(
        "restaurant", F.trunc("date", "month").alias("month_start"), "override",
        F.abs(F.col("sales") - F.col("forecast")).alias("fe"),
        F.abs(F.col("sales") - F.coalesce("override", "forecast")).alias("ee"))
    per_month = (scored.groupBy("restaurant", "month_start")
                 .agg(F.count(F.lit(1)).alias("days"), F.count("override").alias("overridden_days"),
                      F.sum("fe").cast("decimal(28,2)").alias("forecast_abs_error"),
                      F.sum("ee").cast("decimal(28,2)").alias("effective_abs_error")))
    reduction = F.col("forecast_abs_error") - F.col("effective_abs_error")
    return per_month.select(
        "restaurant", "month_start", "days", "overridden_days", "forecast_abs_error", "effective_abs_error",
        reduction.cast("decimal(28,2)").alias("error_reduction"),
        F.when(F.col("forecast_abs_error") != 0,
               reduction.cast("double") / F.col("forecast_abs_error").cast("double") * 100)
         .alias("reduction_pct"))


def hourly_forecast_error(sales: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per site and hour of day: the hourly feed's latest forecasts against net sales of that hour.

    An hour counts when it has non-NULL net sales and a latest hourly version
    with an amount (versions tied on the latest issue time: highest id).
    ``abs_error`` sums the absolute differences; ``wape_pct`` relates it to the
    hour's total sales (NULL when they are zero); ``bias`` is forecast minus
    sales, positive when the feed over-forecasts.
    """
    keys = ["restaurant", "date", "hour"]
    actual = (sales.where(F.col("restaurant").isNotNull() & F.col("hour").isNotNull())
              .groupBy("restaurant", F.col("gastronomic_day").alias("date"), "hour")
              .agg(F.sum("total_net").alias("sales"))
              .where(F.col("sales").isNotNull()))
    fc = (latest_single(hourly, keys=keys, ties_col=None).where(F.col("total_gross").isNotNull())
          .select(*keys, F.col("total_gross").alias("forecast")))
    pairs = actual.join(fc, keys)
    per_hour = (pairs.groupBy("restaurant", "hour")
                .agg(F.count(F.lit(1)).alias("days"), F.sum("sales").alias("_s"), F.sum("forecast").alias("_f"),
                     F.sum(F.abs(F.col("sales") - F.col("forecast"))).alias("_e")))
    return per_hour.select(
        "restaurant", "hour", "days", F.col("_s").cast("decimal(28,2)").alias("sales"),
        F.col("_f").cast("decimal(28,2)").alias("forecast"), F.col("_e").cast("decimal(28,2)").alias("abs_error"),
        F.when(F.col("_s") != 0, F.col("_e").cast("double") / F.col("_s").cast("double") * 100).alias("wape_pct"),
        (F.col("_f") - F.col("_s")).cast("decimal(28,2)").alias("bias"))


def error_quantiles_approx(sales: DataFrame, forecasts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily absolute error per site and month.

    ``percentile_approx`` keeps a bounded sketch per group (map-side partial
    aggregation), so a hot site does not gather its values in one place; the
    rank error is at most n / ``accuracy``.
    """
    errors = daily_forecast_error(sales, forecasts).where(F.col("abs_pct_error").isNotNull())
    return (errors.groupBy("restaurant", F.trunc("day", "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("abs_pct_error", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("abs_pct_error", 0.9, accuracy).alias("p90")))


def forecast_vs_last_week(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per site: the forecast's mean error beside that of expecting last week's sales of the same weekday.

    ``skill`` is the share of the simple guess's error that the forecast
    avoids. Days count if both weeks' sales and a non-zero forecast are known.
    """
    week_before = Window.partitionBy("restaurant").orderBy(F.unix_date("gastronomic_day")).rangeBetween(-7, -7)
    daily = named_daily_sales(sales).withColumn("last_week", F.sum("sales").over(week_before))
    latest = latest_single(forecasts, value_cols=("total_gross",), ties_col=None)
    days = (daily.where("sales is not null and last_week is not null")
            .join(latest.where("total_gross <> 0").withColumnRenamed("date", "gastronomic_day"),
                  ["restaurant", "gastronomic_day"])
            .select("restaurant", F.abs(F.col("sales") - F.col("total_gross")).alias("error"),
                    F.abs(F.col("sales") - F.col("last_week")).alias("guess_error")))
    out = days.groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("error").cast("double")).alias("forecast_error"),
        F.avg(F.col("guess_error").cast("double")).alias("last_week_error"),
        F.count(F.when(F.col("error") < F.col("guess_error"), F.lit(1))).alias("forecast_better"))
    return out.withColumn("skill", 1 - F.try_divide("forecast_error", "last_week_error"))
