"""Forecasts broken down by hour, product or sales type: do they add up, and were they right?"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.operators.versions import latest_single

# Breakdown feeds: (output column, source table, column of its categories).
BREAKDOWNS = (
    ("hourly", "predictions_by_hour", "hour"),
    ("supergroup", "supergroup_predictions", "supergroup"),
    ("type", "type_predictions", "sales_type"),
)


def current_amounts(daily: DataFrame, breakdowns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(feed, restaurant, date, category, total_gross): the current version of every amount of the four feeds.

    The daily forecast has the one category 'all'. All feeds go through one latest-version pass.
    """
    def versions(feed: str, rows: DataFrame, category: Column) -> DataFrame:
        return rows.where(F.col("restaurant").isNotNull()).select(
            F.lit(feed).alias("feed"), "restaurant", "date", category.cast("string").alias("category"), "id", "total_gross",
            "created_at")

    feeds = [versions("daily", daily, F.lit("all"))] + [versions(n, rows, F.col(c)) for n, (rows, c) in breakdowns.items()]
    return latest_single(functools.reduce(DataFrame.unionByName, feeds), ("feed", "restaurant", "date", "category"),
                         value_cols=("total_gross",), ties_col=None)


def feed_reconciliation(daily: DataFrame, breakdowns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """The daily forecast of each site and day beside the totals of its breakdowns, and their gaps in percent.

    A total adds up the current version of every category and is NULL if one
    of these amounts is missing.
    """
    current = current_amounts(daily, breakdowns)

    def total(feed: str):
        own = F.col("feed") == feed
        missing = F.count(F.when(own & F.col("total_gross").isNull(), F.lit(1)))
        return F.when(missing == 0, F.sum(F.when(own, F.col("total_gross"))))

    totals = current.groupBy("restaurant", "date").agg(
        F.bool_or(F.col("feed") != "daily").alias("broken_down"), total("daily").cast("decimal(18,2)").alias("daily"),
        *[total(name).cast("decimal(28,2)").alias(name) for name in breakdowns])
    return totals.where("broken_down").select(
        "restaurant", "date", "daily", *breakdowns,
        *[M.pct_change(name, "daily").cast("double").alias(f"{name}_gap_pct") for name in breakdowns])


def _beside_sales(forecasts: DataFrame, product_sales: DataFrame, category: str, amount: str) -> DataFrame:
    """``forecasts`` with ``sold``, the day's sum of ``amount`` in the same category.

    It is 0 where the site sold only other products that day. Days without any
    product sales of the site are left out: they were not loaded or it was closed.
    """
    sold = (product_sales.groupBy("restaurant", F.col("gastronomic_day").alias("date"), category)
            .agg(F.sum(amount).alias("sold"), F.lit(True).alias("has_rows")))
    loaded = product_sales.select("restaurant", F.col("gastronomic_day").alias("date")).distinct()
    return (forecasts.join(loaded, ["restaurant", "date"], "left_semi")
            .join(sold, ["restaurant", "date", category], "left")
            .withColumn("sold", F.when(F.col("has_rows"), F.col("sold")).otherwise(F.lit(0)))
            .drop("has_rows"))


def product_days(forecasts: DataFrame, product_sales: DataFrame) -> DataFrame:
    """The current forecast (``quantity``) and ``sold`` pieces of every site, day and product group where both are known."""
    latest = latest_single(forecasts, ("restaurant", "date", "product_group"), value_cols=("quantity",), ties_col=None)
    return _beside_sales(latest, product_sales, "product_group", "quantity").where("quantity is not null and sold is not null")


def product_mix_accuracy(forecasts: DataFrame, product_sales: DataFrame) -> DataFrame:
    """Per site and product group: forecast against sold quantities, mean absolute error and bias in percent."""
    out = product_days(forecasts, product_sales).groupBy("restaurant", "product_group").agg(
        F.count(F.lit(1)).alias("days"), F.sum("quantity").alias("forecast_quantity"),
        F.sum("sold").cast("bigint").alias("sold_quantity"),
        F.avg(M.abs_pct_error("sold", "quantity").cast("double")).alias("mean_abs_pct_error"))
    return out.withColumn("bias_pct", M.pct_change("sold_quantity", "forecast_quantity").cast("double"))


def supergroup_accuracy(forecasts: DataFrame, product_sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Supergroup forecasts against sales for every site, every company and the whole chain.

    Each site's day counts once in all three levels, so a company's error is
    the mean over its site days, not over its sites.
    """
    company = restaurants.groupBy(F.col("name").alias("restaurant")).agg(F.min_by("company", "id").alias("company"))
    latest = latest_single(forecasts, ("restaurant", "date", "supergroup"), value_cols=("total_gross",), ties_col=None)
    days = (_beside_sales(latest.where("total_gross <> 0"), product_sales, "supergroup", "total_net")
            .where("sold is not null").join(company, "restaurant"))
    levels = [("site", F.col("restaurant")), ("company", F.col("company")), ("chain", F.lit("all"))]
    member = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in levels]))
    return (days.select(member.alias("of"), "supergroup", "total_gross", "sold")
            .groupBy("of.level", "of.name", "supergroup")
            .agg(F.count(F.lit(1)).alias("site_days"), F.sum("total_gross").cast("decimal(28,2)").alias("forecast"),
                 F.sum("sold").cast("decimal(28,2)").alias("sales"),
                 F.avg(M.abs_pct_error("sold", "total_gross").cast("double")).alias("mean_abs_pct_error")))
