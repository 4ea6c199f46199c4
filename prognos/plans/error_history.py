"""How forecast errors are spread and how they change: level shifts, ranges for new forecasts, stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.functions import periods as P
from prognos.operators.quantiles import pooled_quantiles
from prognos.operators.versions import latest_single
from prognos.plans.common import daily_sales, day_errors


def error_level_shifts(sales: DataFrame, forecasts: DataFrame, least_days: int = 5) -> DataFrame:
    """The day that best splits each site's errors into a level before and a level after, both of ``least_days`` at least.

    The best split leaves the smallest squared distances from the two means. That is where the means, weighted by their
    days, lie furthest from the overall one, so running sums of the errors are enough to judge all splits in one pass.
    ``explained`` is the share of the squared distances that the split removes. Equal splits go to the earliest day.
    """
    site = Window.partitionBy("restaurant")
    so_far = site.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the mean keep the sums small, so that nothing is lost when they are squared.
    rows = (day_errors(sales, forecasts).withColumn("mean", F.avg("error").over(site))
            .withColumn("off", F.col("error") - F.col("mean"))
            .select("restaurant", "day", "mean", F.count(F.lit(1)).over(site).alias("days"),
                    F.sum(F.col("off") * F.col("off")).over(site).alias("squares"),
                    (F.max("error").over(site) > F.min("error").over(site)).alias("varies"),
                    F.count(F.lit(1)).over(so_far).alias("n_before"), F.sum("off").over(so_far).alias("off_before"),
                    F.sum("off").over(site).alias("off_all")))
    n_after, off_after = F.col("days") - F.col("n_before"), F.col("off_all") - F.col("off_before")
    splits = rows.where((F.col("n_before") >= least_days) & (n_after >= least_days) & F.col("varies")).select(
        "restaurant", "day", "days", (F.col("mean") + F.col("off_before") / F.col("n_before")).alias("error_before"),
        (F.col("mean") + off_after / n_after).alias("error_after"),
        ((F.col("off_before") ** 2 / F.col("n_before") + off_after ** 2 / n_after) / F.col("squares")).alias("explained"))
    best = splits.groupBy("restaurant", "days").agg(
        F.max(F.struct("explained", (-F.unix_date("day")).alias("earlier"), "day", "error_before", "error_after")).alias("s"))
    return best.select("restaurant", "days", F.col("s.day").alias("shift_day"), "s.error_before", "s.error_after",
                       F.least("s.explained", F.lit(1.0)).alias("explained"))


RANGE = (0.1, 0.9)


def sales_ratios(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(restaurant, date, forecast, sales, ratio): the last forecast issued before each day, and sales as a share of it.

    Forecasts of 0 or less are left out; ``sales`` and ``ratio`` are NULL where no sales are known.
    """
    in_time = forecasts.where(F.col("created_at") < F.col("date").cast("timestamp_ntz"))
    last = latest_single(in_time, value_cols=("total_gross",), ties_col=None).where("total_gross > 0")
    days = last.join(daily_sales(sales).withColumnRenamed("gastronomic_day", "date"), ["restaurant", "date"], "left")
    return days.select("restaurant", "date", F.col("total_gross").alias("forecast"), F.col("sales").cast("decimal(28,2)").alias("sales"),
                       (F.col("sales").cast("double") / F.col("total_gross").cast("double")).alias("ratio"))


def forecast_ranges(ratios: DataFrame, last_known: dt.date, least_ratios: int = 20) -> DataFrame:
    """A range for every forecast after ``last_known`` that holds the middle four fifths of past sales.

    ``ratios`` is a stored result of ``sales_ratios``, which is read several times here. Sites with few past days use the
    ratios of all sites together. Nothing after ``last_known`` moves a range; ``inside`` tests it against later sales.
    """
    past = ratios.where((F.col("date") <= P.date_lit(last_known)) & F.col("ratio").isNotNull())
    low, high = pooled_quantiles(past, "ratio", RANGE)
    own = past.groupBy("restaurant").agg(F.percentile("ratio", F.array(*map(F.lit, RANGE))).alias("own"),
                                         F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_ratios)
    new = ratios.where(F.col("date") > P.date_lit(last_known)).join(own, "restaurant", "left")
    bounds = [F.col("forecast").cast("double") * F.coalesce(F.col("own")[i], F.lit(pooled).cast("double"))
              for i, pooled in enumerate((low, high))]
    new = new.select("restaurant", "date", "forecast", bounds[0].alias("low"), bounds[1].alias("high"), "sales")
    return new.withColumn("inside", F.col("sales").cast("double").between(F.col("low"), F.col("high")))


def range_coverage(ranges: DataFrame) -> DataFrame:
    """How often sales fell inside their range, per site and (restaurant NULL) overall."""
    tested = ranges.where("inside is not null")
    return tested.rollup("restaurant").agg(F.count(F.lit(1)).alias("days"), F.avg(F.col("inside").cast("int")).alias("share_inside"))


PERIODS = (7, 28, 91, 182)
#: Larger sketches rank more exactly; this size keeps ranks within one percent.
SKETCH_SIZE = 400
SUMMARY_SCHEMA = (T.StructType().add("run_date", T.DateType()).add("company", T.StringType()).add("facts", T.LongType())
                  .add("n", T.LongType()).add("errors", T.BinaryType()))


def facts_per_day(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(run_date, facts): how many sales and forecast rows each day has, which tells whether its summary still holds."""
    both = sales.select(F.col("gastronomic_day").alias("run_date")).unionByName(forecasts.select(F.col("date").alias("run_date")))
    return both.groupBy("run_date").agg(F.count(F.lit(1)).alias("facts"))


def error_summaries(sales: DataFrame, forecasts: DataFrame, restaurants: DataFrame, facts: DataFrame) -> DataFrame:
    """One sketch of the absolute errors per company and day of ``facts``; a day without errors has a row without company."""
    company = restaurants.groupBy(F.col("name").alias("restaurant")).agg(F.min_by("company", "id").alias("company"))
    errors = day_errors(sales, forecasts).join(company, "restaurant").withColumnRenamed("day", "run_date")
    sketches = errors.groupBy("run_date", "company").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.abs("error"), SKETCH_SIZE).alias("errors"))
    return facts.join(sketches, "run_date", "left").select("run_date", "company", "facts", F.coalesce("n", F.lit(0)).alias("n"), "errors")


def quantiles_of_periods(summaries: DataFrame, last_day: dt.date) -> DataFrame:
    """Median and 90th percentile of the errors of the last 7, 28, 91 and 182 days, from daily summaries alone."""
    age = F.date_diff(P.date_lit(last_day), F.col("run_date"))
    periods = F.explode(F.filter(F.array(*map(F.lit, PERIODS)), lambda days: days > age))
    each = summaries.where(F.col("company").isNotNull() & (age >= 0)).select(periods.alias("period_days"), "company", "n", "errors")
    merged = (each.withColumn("company", F.explode(F.array("company", F.lit("all")))).groupBy("period_days", "company")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("errors", SKETCH_SIZE).alias("errors")))
    return merged.select("period_days", "company", "n", *[
        F.kll_sketch_get_quantile_double("errors", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])
