"""Keeping the source tables fit for reports: clean sales, and an archive of outdated forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions import periods as P

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _plain(name: str) -> Column:
    """A site name without outer white space, in lower case."""
    return F.lower(F.btrim(F.col(name), F.lit(WHITE_SPACE)))


def with_site(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """``sales`` with ``site`` (id, name): the only account of exactly that name, else the only one of that plain name.

    ``site`` is NULL for unknown, ambiguous and missing names.
    """
    only = F.when(F.count(F.lit(1)) == 1, F.first(F.struct("id", "name")))
    exact = restaurants.groupBy(F.col("name").alias("restaurant")).agg(only.alias("exact"), F.lit(True).alias("named"))
    loose = restaurants.groupBy(_plain("name").alias("plain")).agg(only.alias("loose"))
    found = sales.join(exact, "restaurant", "left").withColumn("plain", _plain("restaurant")).join(loose, "plain", "left")
    site = F.when(F.col("named"), F.col("exact")).otherwise(F.col("loose"))
    return found.select(*[sales[c] for c in sales.columns], site.alias("site"))


def clean_daily_sales(placed: DataFrame) -> DataFrame:
    """Sales per site and day from rows with a ``site``; a batch loaded several times counts once.

    Rows of a site that agree in everything but the spelling of its name are
    one batch. ``repeats`` is how many rows were such further loads.
    """
    same = [c for c in placed.columns if c not in ("restaurant", "site")]
    batches = placed.where("site is not null").groupBy("site", *same).agg(F.count(F.lit(1)).alias("loads"))
    return batches.groupBy("site", F.col("gastronomic_day").alias("day")).agg(
        F.sum("total_net").cast("decimal(28,2)").alias("net"), F.sum("total_gross").cast("decimal(28,2)").alias("gross"),
        F.count(F.lit(1)).alias("batches"), F.sum(F.col("loads") - 1).alias("repeats"),
    ).select(F.col("site.id").alias("site_id"), F.col("site.name").alias("restaurant"), "day", "net", "gross", "batches",
             "repeats")


def with_archive_flag(forecasts: DataFrame, today: dt.date) -> DataFrame:
    """``forecasts`` with ``part``: 'archived' for versions that no report from ``today`` on reads, else 'kept'.

    Those are versions for past days, issued before today, that a later version replaced.
    """
    newest = forecasts.groupBy("restaurant", "date").agg(F.max("created_at").alias("newest"))
    outdated = ((F.col("date") < P.date_lit(today)) & (F.col("created_at") < P.ts_lit(P.day_start(today)))
                & (F.col("created_at") < F.col("newest")))
    return (forecasts.join(newest, ["restaurant", "date"], "left")
            .select(*[forecasts[c] for c in forecasts.columns],
                    F.when(outdated, F.lit("archived")).otherwise(F.lit("kept")).alias("part")))
