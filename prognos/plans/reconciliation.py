"""One total per site and day: forecasts adjusted as little as possible until they add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.plans.breakdowns import current_amounts


def reconciled_forecasts(daily: DataFrame, breakdowns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every current forecast row beside the amount with which all usable feeds of its site and day have one total.

    A feed is usable if none of its amounts is missing or negative and they add up to more than 0; at least two feeds
    are needed. The adjustment is the least one, measured as the sum of (reconciled - forecast)² / forecast. Within a feed
    it scales all amounts alike, and the common total is then the harmonic mean of the feeds' totals, so no solver runs:
    both are aggregates over the rows of one site and day. Feeds that agree already stay as they are.
    """
    rows = current_amounts(daily, breakdowns)
    sound = F.coalesce(F.col("total_gross") >= 0, F.lit(False))
    feeds = rows.groupBy("restaurant", "date", "feed").agg(
        F.bool_and(sound).alias("sound"), F.sum("total_gross").cast("double").alias("total"),
        F.collect_list(F.struct("category", "total_gross")).alias("amounts")).where("sound and total > 0")
    days = feeds.groupBy("restaurant", "date").agg(
        F.count(F.lit(1)).alias("feeds"), (F.count(F.lit(1)) / F.sum(1 / F.col("total"))).alias("common"),
        F.collect_list(F.struct("feed", "total", "amounts")).alias("each")).where("feeds > 1")
    each = days.select("restaurant", "date", "common", F.explode("each").alias("f"))
    amounts = each.select("restaurant", "date", "common", "f.feed", "f.total", F.explode("f.amounts").alias("a"))
    return amounts.select(
        "restaurant", "date", "feed", "a.category", F.col("a.total_gross").alias("forecast"),
        (F.col("a.total_gross").cast("double") * (F.col("common") / F.col("total"))).alias("reconciled"))


def unequal_totals(reconciled: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Site days whose feeds still differ by more than rounding; none, unless something went wrong."""
    totals = reconciled.groupBy("restaurant", "date", "feed").agg(F.sum("reconciled").alias("total"))
    spread = totals.groupBy("restaurant", "date").agg(F.min("total").alias("least"), F.max("total").alias("most"))
    return spread.where(F.col("most") - F.col("least") > tolerance * F.col("most"))
