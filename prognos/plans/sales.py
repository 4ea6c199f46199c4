"""Queries over the raw POS sales batches: daily totals, anchors, duplicate and
late loads, and days that lack a forecast or sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.plans.common import daily_sales

SALES_COLUMNS = ("gastronomic_day", "restaurant", "hour", "total_net", "total_gross", "guests", "loaded_at")


def daily_sales_totals(sales: DataFrame) -> DataFrame:
    """Net and gross sales and batch count per site and business day; NULL site is a group."""
    return (sales.groupBy("restaurant", "gastronomic_day")
            .agg(F.sum("total_net").alias("total_net"), F.sum("total_gross").alias("total_gross"),
                 F.count(F.lit(1)).alias("batches")))


def last_sales_day(sales: DataFrame) -> DataFrame:
    """First and last business day with loaded sales and the number of such days, per site."""
    days = sales.where(F.col("restaurant").isNotNull()).select("restaurant", "gastronomic_day").distinct()
    return (days.groupBy("restaurant")
            .agg(F.min("gastronomic_day").alias("first_day"), F.max("gastronomic_day").alias("last_day"),
                 F.count(F.lit(1)).alias("days")))


def sales_duplicate_batches(sales: DataFrame) -> DataFrame:
    """Full sales rows loaded more than once, with the net amount they add in excess."""
    copies = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    extra = (F.col("total_net") * (F.col("copies") - 1)).cast("decimal(28,2)")
    return copies.select(*SALES_COLUMNS, "copies", extra.alias("extra_net"))


def late_sales_loads(sales: DataFrame) -> DataFrame:
    """Business days whose last batch was loaded later than the following day."""
    days = (sales.where(F.col("restaurant").isNotNull())
            .groupBy("restaurant", "gastronomic_day")
            .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
                 F.count(F.lit(1)).alias("batches")))
    delay = F.datediff(F.to_date("last_loaded_at"), F.col("gastronomic_day"))
    return (days.where(delay > 1)
            .select("restaurant", "gastronomic_day", "first_loaded_at", "last_loaded_at",
                    delay.cast("int").alias("delay_days"), "batches"))


def forecast_keys(forecasts: DataFrame) -> DataFrame:
    """Distinct (restaurant, date) keys of the forecast table with their version counts."""
    return forecasts.groupBy("restaurant", "date").agg(F.count(F.lit(1)).alias("versions"))


def sales_days_without_forecast(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Site days with sales but no forecast version at all, whatever its amounts."""
    daily = daily_sales(sales.where(F.col("restaurant").isNotNull()))
    keys = forecasts.select("restaurant", F.col("date").alias("gastronomic_day")).distinct()
    return (daily.join(keys, ["restaurant", "gastronomic_day"], "left_anti")
            .select("restaurant", "gastronomic_day", F.col("sales").alias("total_net")))


def forecast_days_without_sales(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Forecast keys inside their site's sales span for which no sales were loaded."""
    named = sales.where(F.col("restaurant").isNotNull())
    days = named.select("restaurant", F.col("gastronomic_day").alias("date")).distinct()
    spans = days.groupBy("restaurant").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    keys = forecast_keys(forecasts).join(spans, "restaurant").where(F.col("date").between(F.col("lo"), F.col("hi")))
    return keys.join(days, ["restaurant", "date"], "left_anti").select("restaurant", "date", "versions")
