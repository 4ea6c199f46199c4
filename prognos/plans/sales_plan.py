"""Looking ahead: the sales a site should staff for hour by hour, and a yardstick for its daily forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import periods as P
from prognos.operators.versions import latest_single
from prognos.plans.common import daily_sales


def hours_to_plan(overrides: DataFrame, forecasts: DataFrame, by_hour: DataFrame, timeline: DataFrame,
                  restaurants: DataFrame) -> DataFrame:
    """Every hour of the hourly forecast with what a plan needs: its site, the day's amount, its weight, whether it is open.

    The day's amount is the newest manual override, or without one the newest forecast. A missing or negative hourly
    forecast weighs nothing.
    """
    keys = ["restaurant", "date"]
    entered = latest_single(overrides, value_cols=("total_gross",), ties_col=None).withColumnRenamed("total_gross", "entered")
    issued = latest_single(forecasts, value_cols=("total_gross",), ties_col=None).withColumnRenamed("total_gross", "issued")
    hours = latest_single(by_hour, (*keys, "hour"), value_cols=("total_gross",), ties_col=None)
    sites = restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant"))
    rows = hours.join(sites, "restaurant", "left").join(entered, keys, "left").join(issued, keys, "left")
    rows = rows.withColumn("day_of_week", F.weekday("date"))
    in_force = ((rows.restaurant_id == timeline.restaurant_id) & (rows.day_of_week == timeline.day_of_week)
                & (rows.date >= timeline.from_date) & (timeline.to_date.isNull() | (rows.date <= timeline.to_date)))
    is_open = F.coalesce((F.col("hour") >= F.col("start_hour")) & (F.col("hour") < F.col("end_hour")), F.lit(False))
    return rows.join(timeline.drop("opening_hours_id"), in_force, "left").select(
        rows.restaurant_id, "restaurant", "date", "hour", F.greatest(F.coalesce("total_gross", F.lit(0)), F.lit(0)).alias("weight"),
        F.coalesce("entered", "issued").alias("day_amount"),
        F.when(F.col("entered").isNotNull(), "override").otherwise("forecast").alias("source"), is_open.alias("open"))


def hourly_sales_plan(hours: DataFrame) -> DataFrame:
    """The day's amount shared out over its open hours by weight.

    The running total is rounded, and each hour gets what it adds to that. So every hour is within 0.01 of its exact share
    and a day's hours add up to its amount.
    """
    day = Window.partitionBy("restaurant_id", "date")
    rows = hours.where("restaurant_id is not null and open and weight > 0 and day_amount > 0")
    part = (F.sum("weight").over(day.orderBy("hour")).cast("double") / F.sum("weight").over(day).cast("double"))
    running = F.round(F.col("day_amount").cast("double") * part, 2).cast("decimal(18,2)")
    before = F.coalesce(F.lag("running").over(day.orderBy("hour")), F.lit(0))
    return rows.withColumn("running", running).select(
        "restaurant_id", "restaurant", "date", "hour", (F.col("running") - before).cast("decimal(18,2)").alias("amount"), "source")


def unplanned_days(hours: DataFrame) -> DataFrame:
    """(restaurant, date, reason) for days that have an hourly forecast but get no plan."""
    days = hours.groupBy("restaurant", "date").agg(
        F.max("restaurant_id").isNull().alias("unknown"), (F.coalesce(F.max("day_amount"), F.lit(0)) <= 0).alias("no_amount"),
        (~F.bool_or("open")).alias("closed"), (~F.bool_or(F.col("open") & (F.col("weight") > 0))).alias("no_weight"))
    reason = (F.when(F.col("unknown"), "no account of that name").when(F.col("no_amount"), "no positive amount for the day")
              .when(F.col("closed"), "closed").when(F.col("no_weight"), "no forecast for the open hours"))
    return days.select("restaurant", "date", reason.alias("reason")).where("reason is not null")


def wrong_totals(plan: DataFrame, hours: DataFrame) -> DataFrame:
    """Planned days whose hours don't add up to the day's amount; none, unless something went wrong."""
    amounts = hours.groupBy("restaurant_id", "date").agg(F.max("day_amount").alias("day_amount"))
    totals = plan.groupBy("restaurant_id", "date").agg(F.sum("amount").alias("planned"))
    return totals.join(amounts, ["restaurant_id", "date"]).where("planned <> day_amount")


def challenger_forecast(sales: DataFrame, forecasts: DataFrame, phases: dict[str, tuple[dt.date, dt.date]], weeks: int = 8) -> DataFrame:
    """A forecast from each site's own sales: the mean of the same weekday over the ``weeks`` before a phase.

    Sites without sales in the last 28 days before a phase are left out. A weekday without sales gets the site's mean over
    all days. Nothing from a phase's first day on enters its forecasts. ``issued`` is what the chain's own forecast said
    when the phase began.
    """
    days = daily_sales(sales.where(F.col("restaurant").isNotNull())).withColumnRenamed("gastronomic_day", "date")
    parts = []
    for phase, (first, last) in phases.items():
        known = days.where(F.col("date").between(P.date_lit(first - dt.timedelta(weeks=weeks)), P.date_lit(first - dt.timedelta(days=1))))
        known = known.where("sales is not null").withColumn("weekday", F.weekday("date"))
        recent = F.max("date") >= P.date_lit(first - dt.timedelta(days=28))
        sites = known.groupBy("restaurant").agg(F.avg("sales").alias("usual"), recent.alias("recent")).where("recent")
        by_weekday = known.groupBy("restaurant", "weekday").agg(F.avg("sales").alias("same_day"))
        target = sites.withColumn("date", F.explode(F.sequence(P.date_lit(first), P.date_lit(last)))).withColumn("weekday", F.weekday("date"))
        issued = latest_single(forecasts.where((F.col("created_at") < P.ts_lit(P.day_start(first)))
                                               & F.col("date").between(P.date_lit(first), P.date_lit(last))),
                               value_cols=("total_gross",), ties_col=None)
        expected = F.greatest(F.coalesce("same_day", "usual").cast("double"), F.lit(0.0))
        parts.append(target.join(by_weekday, ["restaurant", "weekday"], "left").join(issued, ["restaurant", "date"], "left")
                     .join(days, ["restaurant", "date"], "left")
                     .select(F.lit(phase).alias("phase"), "restaurant", "date", expected.alias("challenger"),
                             F.col("total_gross").alias("issued"), F.col("sales").cast("decimal(28,2)").alias("sales")))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def forecast_contest(challenger: DataFrame, sales: DataFrame) -> DataFrame:
    """Summed absolute errors of the challenger, the issued forecast and last week's sales, over days that have all of them."""
    week_ago = daily_sales(sales).select("restaurant", F.date_add("gastronomic_day", 7).alias("date"), F.col("sales").alias("last_week"))
    rows = challenger.join(week_ago, ["restaurant", "date"]).where("sales is not null and issued is not null and last_week is not null")
    return rows.groupBy("phase").agg(F.count(F.lit(1)).alias("days"), *[
        F.sum(F.abs(F.col("sales") - F.col(name))).cast("double").alias(f"{name}_error") for name in ("challenger", "issued", "last_week")])
