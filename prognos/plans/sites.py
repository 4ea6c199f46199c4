"""Site accounts, the monitored list and opening hours: name resolution and
change tracking against the frozen baseline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.operators.compare import rows_missing_from
from prognos.plans.reports import HOURS_TUPLE

HOURS_OUT = ("id", "restaurant", "day_of_week", "start_hour", "end_hour", "start_date", "end_date")


def site_names(restaurants: DataFrame) -> DataFrame:
    """Account id to name, the only place where opening hours meet site names."""
    return restaurants.select(F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant"))


def opening_hours_named(hours: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Live opening hours with the site name resolved; unknown ids are left out."""
    return hours.join(site_names(restaurants), "restaurant_id", "inner").select(
        "id", "restaurant_id", "restaurant", "day_of_week", "start_hour", "end_hour", "start_date", "end_date")


def monitored_site_list(monitored: DataFrame, restaurants: DataFrame) -> DataFrame:
    """The deduplicated allow-list, its positions and whether each name is a known account."""
    kept = (monitored.where(F.col("restaurant").isNotNull())
            .groupBy("restaurant").agg(F.min("site_pos").alias("site_pos")))
    names = restaurants.select(F.col("name").alias("restaurant"), F.lit(True).alias("known")).distinct()
    listed = kept.join(names, "restaurant", "left")
    # The allow-list is a configuration table; ranking it in one partition is bounded by its size.
    position = F.rank().over(Window.orderBy("site_pos")).cast("int")
    return listed.select("restaurant", "site_pos", position.alias("position"),
                         F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def _normalized(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_site_names(facts: Mapping[str, DataFrame], restaurants: DataFrame) -> DataFrame:
    """Site names used in fact tables that equal no account name byte for byte.

    ``near_match`` tells whether the name equals some account name after
    trimming outer white space and lower-casing both, i.e. whether it is a
    spelling variant of a real site rather than an unknown one.
    """
    names = restaurants.select(F.col("name").alias("restaurant")).distinct()
    folded = restaurants.select(_normalized(F.col("name")).alias("_folded"), F.lit(True).alias("near_match")).distinct()
    parts = []
    for table, df in facts.items():
        counts = (df.where(F.col("restaurant").isNotNull()).groupBy("restaurant")
                  .agg(F.count(F.lit(1)).alias("rows")))
        unknown = counts.join(names, "restaurant", "left_anti")
        parts.append(unknown.select(F.lit(table).alias("source_table"), "restaurant", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("_folded", _normalized(F.col("restaurant")))
    return (out.join(folded, "_folded", "left")
            .select("source_table", "restaurant", "rows",
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def _resolved(hours: DataFrame, restaurants: DataFrame) -> DataFrame:
    return hours.join(site_names(restaurants), "restaurant_id", "inner")


def opening_hours_changes_all_sites(current: DataFrame, baseline: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Live rows of every account missing from the baseline; ``in_baseline_id`` marks edits."""
    live = _resolved(current, restaurants)
    base = _resolved(baseline, restaurants)
    changed = rows_missing_from(live, base.select(*HOURS_TUPLE), HOURS_TUPLE)
    base_ids = baseline.select(F.col("id").alias("_bid")).distinct()
    flagged = changed.join(base_ids, changed["id"] == base_ids["_bid"], "left")
    return flagged.select(*HOURS_OUT, F.col("_bid").isNotNull().alias("in_baseline_id"))


def opening_hours_removed(current: DataFrame, baseline: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Baseline rows whose tuple no longer occurs live: deletions, and edits with their old values."""
    live = _resolved(current, restaurants)
    base = _resolved(baseline, restaurants)
    return rows_missing_from(base, live.select(*HOURS_TUPLE), HOURS_TUPLE).select(*HOURS_OUT)
