"""Health of the five forecast feeds: newest version, nightly runs, staleness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import periods as P
from prognos.operators.sites import not_excluded
from prognos.plans.common import feed_timestamps


def feed_last_run(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and site: exact time of the newest version and number of versions."""
    rows = feed_timestamps(dict(feeds)).where(F.col("restaurant").isNotNull())
    return (rows.groupBy("feed", "restaurant")
            .agg(F.max("created_at").alias("last_created_at"), F.count(F.lit(1)).alias("versions")))


def feed_run_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed, site and issue day: rows issued, first and last issue time."""
    rows = feed_timestamps(dict(feeds)).where(F.col("restaurant").isNotNull() & F.col("created_at").isNotNull())
    return (rows.groupBy("feed", "restaurant", F.to_date("created_at").alias("issue_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at")))


def feed_gap_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and site: calendar days inside its active span on which no version was issued.

    The span runs from the first to the last issue day. Rows are reduced to one
    per feed, site and issue day before the shuffle, so the window that pairs
    each run day with the one before it holds one row per day a feed ran, however
    many rows a run issues or however large a site is. Each gap between two
    consecutive run days is then expanded into its missing days.
    """
    rows = feed_timestamps(dict(feeds)).where(F.col("restaurant").isNotNull() & F.col("created_at").isNotNull())
    days = rows.select("feed", "restaurant", F.to_date("created_at").alias("run_day")).distinct()
    w = Window.partitionBy("feed", "restaurant").orderBy("run_day")
    gaps = (days.select("feed", "restaurant", F.lag("run_day").over(w).alias("previous_run_day"),
                        F.col("run_day").alias("next_run_day"))
                .where(F.datediff("next_run_day", "previous_run_day") > 1))
    missing = F.sequence(F.date_add("previous_run_day", 1), F.date_sub("next_run_day", 1))
    return gaps.select("feed", "restaurant", F.explode(missing).alias("missing_day"),
                       "previous_run_day", "next_run_day")


def stale_feeds(feeds: Mapping[str, DataFrame], exclude: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Feed and site pairs whose newest version is older than the run day."""
    rows = feed_timestamps(dict(feeds)).where(not_excluded("restaurant", exclude))
    last = rows.groupBy("feed", "restaurant").agg(F.to_date(F.max("created_at")).alias("last_day"))
    today = P.date_lit(as_of.date())
    return (last.where(F.col("last_day").isNull() | (F.col("last_day") < today))
            .select("feed", "restaurant", "last_day",
                    F.datediff(today, F.col("last_day")).cast("int").alias("days_behind")))
