"""Opening hours as one timeline per site, and stretches in which an open site sold nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import periods as P

SITE_DAY = ("restaurant_id", "day_of_week")


def opening_hours_timeline(hours: DataFrame) -> DataFrame:
    """The rule in force for every site and weekday, one row per unbroken stretch of dates.

    Of several rules that hold, the one that started last is in force, then the one with the greatest id; so a season
    interrupts the regular hours. All rules of a site and weekday are cut where any of them starts or ends. Within such
    a piece nothing changes, so its rule is a plain maximum, and neighbouring pieces with the same rule are joined again.
    A NULL ``to_date`` means without end.
    """
    valid = hours.where("end_date is null or end_date >= start_date")
    cuts = valid.select(*SITE_DAY, F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("from_date"))
    after = F.lead("from_date").over(Window.partitionBy(*SITE_DAY).orderBy("from_date"))
    pieces = cuts.where("from_date is not null").distinct().withColumn("to_date", F.date_sub(after, 1))
    rule = F.max(F.struct("start_date", F.col("id").alias("opening_hours_id"), "start_hour", "end_hour"))
    in_force = (pieces.join(valid, [*SITE_DAY])
                .where("start_date <= from_date and (end_date is null or end_date >= from_date)")
                .groupBy(*SITE_DAY, "from_date", "to_date").agg(rule.alias("rule")))

    order = Window.partitionBy(*SITE_DAY).orderBy("from_date")
    continues = (F.lag("rule").over(order).eqNullSafe(F.col("rule"))
                 & F.lag("to_date").over(order).eqNullSafe(F.date_sub("from_date", 1)))
    numbered = in_force.withColumn("starts", (~continues).cast("int")).withColumn("stretch", F.sum("starts").over(order))
    joined = numbered.groupBy(*SITE_DAY, "stretch", "rule").agg(
        F.min("from_date").alias("from_date"), F.max_by("to_date", "from_date").alias("to_date"))
    return joined.select(*SITE_DAY, "from_date", "to_date", "rule.opening_hours_id", "rule.start_hour", "rule.end_hour")


def open_hours(timeline: DataFrame, sites: DataFrame, last_day: dt.date) -> DataFrame:
    """Every hour in which each of ``sites`` (restaurant_id, restaurant, first_day) should be open, up to ``last_day``."""
    first = F.greatest("from_date", "first_day")
    first = F.date_add(first, F.pmod(F.col("day_of_week") - F.weekday(first), F.lit(7)))
    last = F.least(F.coalesce("to_date", P.date_lit(last_day)), P.date_lit(last_day))
    weekly = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("interval 7 days")))
    hourly = F.when(F.col("start_hour") < F.col("end_hour"), F.sequence("start_hour", F.col("end_hour") - 1))
    return (sites.join(timeline, "restaurant_id").withColumn("first", first).withColumn("last", last)
            .select("restaurant_id", "restaurant", hourly.alias("hours"), F.explode(weekly).alias("day"))
            .select("restaurant_id", "restaurant", "day", F.explode("hours").alias("hour")))


def sales_outages(sales: DataFrame, hours: DataFrame, restaurants: DataFrame, last_day: dt.date,
                  least_hours: int = 4) -> DataFrame:
    """Runs of at least ``least_hours`` successive open hours without any sales row, from a site's first sales day on.

    Closed hours between them neither end a run nor count. The hours of a site are numbered by how many hours with sales
    came before, which all hours of one run share. A site has at most 24 rows a day there, however many batches it loads.
    """
    first = sales.groupBy("restaurant").agg(F.min("gastronomic_day").alias("first_day"))
    sites = (restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant")).distinct()
             .join(first, "restaurant"))
    sold = sales.select("restaurant", F.col("gastronomic_day").alias("day"), "hour", F.lit(True).alias("sold")).distinct()
    at = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    expected = open_hours(opening_hours_timeline(hours), sites, last_day).join(sold, ["restaurant", "day", "hour"], "left")
    site = Window.partitionBy("restaurant_id")
    so_far = site.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (expected.withColumn("at", at).withColumn("run", F.count("sold").over(so_far))
            .withColumn("last_open", F.max("at").over(site)).where("sold is null")
            .groupBy("restaurant_id", "restaurant", "run", "last_open")
            .agg(F.min("at").alias("start_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("open_hours")))
    return runs.where(F.col("open_hours") >= least_hours).select(
        "restaurant_id", "restaurant", "start_at", (F.col("last_at") + F.expr("interval 1 hour")).alias("end_at"),
        "open_hours", (F.col("last_at") == F.col("last_open")).alias("ongoing"))
