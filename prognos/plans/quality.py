"""Data-quality checks behind the daily reports' known distortions: double
submissions of overrides, forecast runs that missed the report time, tied
latest versions, and overlapping opening hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.operators.versions import latest_versions


def double_override_submissions(overrides: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Overrides repeating the previous entry of the same site, target day, amount and
    comment within ``within_seconds``; the override report lists both.

    Entries are compared only with their predecessor, so no pairs are formed.
    A content group is split into buckets of entry time a little wider than
    ``within_seconds``: entries are ordered only within one bucket, and the
    first entry of a bucket takes its predecessor from the last entry of the
    bucket just before, the only earlier bucket close enough to matter. A group
    entered very often is thus never sorted in one task.
    """
    content = ["restaurant", "date", "total_gross", "comment"]
    # Buckets are a second wider than the limit, so a predecessor is never two
    # buckets away. They are cut from the zone-less wall clock in microseconds.
    width = (max(0, int(within_seconds)) + 1) * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                              F.col("created_at"))
    bucket = ((micros - F.pmod(micros, F.lit(width))) / width).cast("bigint")
    rows = overrides.select(*content, "id", "created_at", bucket.alias("_bucket"))
    w = Window.partitionBy(*content, "_bucket").orderBy("created_at", "id")
    inside = rows.select("*", F.lag("id").over(w).alias("_lag_id"),
                         F.lag("created_at").over(w).alias("_lag_at"),
                         F.row_number().over(w).alias("_pos"))
    last = (rows.where(F.col("_bucket").isNotNull())
            .groupBy(*content, "_bucket")
            .agg(F.max_by(F.struct("id", "created_at"), F.struct("created_at", "id")).alias("_last"))
            .select(*[F.col(c).alias(f"_p_{c}") for c in content],
                    (F.col("_bucket") + 1).alias("_p_bucket"), "_last"))
    cond = [inside[c].eqNullSafe(last[f"_p_{c}"]) for c in content] + [
        inside["_bucket"] == last["_p_bucket"], inside["_pos"] == 1]
    joined = inside.join(last, cond, "left")
    prev_id = F.when(F.col("_pos") == 1, F.col("_last.id")).otherwise(F.col("_lag_id"))
    prev_at = F.when(F.col("_pos") == 1, F.col("_last.created_at")).otherwise(F.col("_lag_at"))
    prev = joined.select(*[inside[c] for c in content], inside["id"], inside["created_at"],
                         prev_id.alias("previous_id"), prev_at.alias("previous_created_at"))
    gap = F.timestamp_diff("SECOND", F.col("previous_created_at"), F.col("created_at"))
    exact = F.timestamp_diff("MICROSECOND", F.col("previous_created_at"), F.col("created_at"))
    return (prev.where(F.col("previous_id").isNotNull() & (exact <= within_seconds * 1_000_000))
            .select("id", "previous_id", "restaurant", "date", "total_gross", "comment", "created_at",
                    gap.cast("bigint").alias("seconds_after")))


def late_forecast_runs(forecasts: DataFrame, run_time: dt.time = dt.time(4, 15),
                       night_ends: dt.time = dt.time(12, 0)) -> DataFrame:
    """Nights on which a site's first forecast version came after the report time.

    The nightly run of a day is every version issued between midnight and
    ``night_ends``. When its first version is later than ``run_time``, that
    day's reports used the previous night's forecasts.
    """
    issued = forecasts.where(F.col("restaurant").isNotNull() & F.col("created_at").isNotNull())
    clock = F.date_format("created_at", "HH:mm:ss.SSSSSS")
    night = issued.where(clock < F.lit(night_ends.strftime("%H:%M:%S.%f")))
    runs = (night.groupBy("restaurant", F.to_date("created_at").alias("issue_day"))
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.count(F.lit(1)).alias("versions")))
    return runs.where(F.date_format("first_at", "HH:mm:ss.SSSSSS") > F.lit(run_time.strftime("%H:%M:%S.%f")))


def tied_latest_versions(forecasts: DataFrame) -> DataFrame:
    """Forecast keys whose latest issue time holds several versions; each latest-version
    sum counts all of them."""
    tied = (latest_versions(forecasts).groupBy("restaurant", "date", "created_at")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("total_gross").alias("distinct_amounts"),
                 F.min("total_gross").alias("min_total_gross"), F.max("total_gross").alias("max_total_gross"),
                 F.sum("total_gross").alias("counted_total_gross")))
    return tied.where(F.col("versions") > 1).select(
        "restaurant", "date", "created_at", "versions", "distinct_amounts", "min_total_gross", "max_total_gross",
        F.col("counted_total_gross").cast("decimal(28,2)").alias("counted_total_gross"))


def opening_hours_overlaps(hours: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Live opening-hours rows whose date range overlaps an earlier-starting row of the
    same site and weekday (open-ended rows run forever).

    A running maximum of the end dates seen so far, per site and weekday,
    finds overlaps in one ordered pass instead of comparing all pairs.
    """
    named = hours.join(restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant")),
                       "restaurant_id", "inner")
    w = (Window.partitionBy("restaurant_id", "day_of_week").orderBy("start_date", "id")
         .rowsBetween(Window.unboundedPreceding, -1))
    far = F.lit("9999-12-31").cast("date")
    ends = named.withColumn("_end", F.coalesce(F.col("end_date"), far))
    reach = ends.withColumn("_reach", F.max("_end").over(w)).withColumn(
        "_by", F.max_by("id", F.struct("_end", "id")).over(w))
    return (reach.where(F.col("_reach") >= F.col("start_date"))
            .select("id", "restaurant", "day_of_week", "start_hour", "end_hour", "start_date", "end_date",
                    F.col("_by").alias("overlaps_id")))
