"""Intermediate results shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.operators.versions import latest_single


def daily_sales(sales: DataFrame, net: str = "total_net") -> DataFrame:
    """Net sales per (restaurant, gastronomic_day), every loaded row counted.

    Re-loaded duplicate batches are summed as the source holds them. A day
    whose amounts are all NULL keeps its row with a NULL total. The partial
    aggregate runs before the shuffle, so one row per site and day is shipped.
    """
    return (sales.groupBy("restaurant", "gastronomic_day")
                 .agg(F.sum(net).alias("sales")))


def feed_timestamps(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union of forecast feeds as (feed, restaurant, created_at) rows."""
    parts = [df.select(F.lit(name).alias("feed"), "restaurant", "created_at")
             for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def day_errors(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """(restaurant, day, error): sales above or below the current forecast, in percent of it, wherever both are known.

    Of versions tied on the latest issue time, the one with the greatest id counts. Days without a forecast or with
    one of 0 are left out.
    """
    current = latest_single(forecasts, value_cols=("total_gross",), ties_col=None)
    days = daily_sales(sales).withColumnRenamed("gastronomic_day", "date").join(current, ["restaurant", "date"])
    error = (F.col("sales").cast("double") - F.col("total_gross")) / F.col("total_gross") * 100
    return days.where("sales is not null and total_gross <> 0").select("restaurant", F.col("date").alias("day"), error.alias("error"))
