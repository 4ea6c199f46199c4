"""Run settings: the moment a run stands for and the sites it leaves out."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# Test kitchens and demo accounts that produce forecasts but are not real
# sites; the freshness reports leave them out by exact name.
EXCLUDED_SITES: tuple[str, ...] = ("Kvern Testkjøkken", "Kvern Demo")

# The scheduled run the stored snapshot was taken for. A daily deployment sets
# spark.prognos.asOf (ISO text) for each run instead.
SNAPSHOT_RUN = dt.datetime(2026, 11, 30, 4, 15, 0)

# When the stored snapshot was taken: the present of checks that wait for rows.
SNAPSHOT_TAKEN = dt.datetime(2026, 11, 30, 6, 0, 0)


@dataclass(frozen=True)
class RunSettings:
    """Parameters shared by all reports of one run.

    ``as_of`` replaces the wall clock of every report, so one run always sees
    one instant. It does not hide rows created later.
    """

    as_of: dt.datetime = SNAPSHOT_RUN
    exclude: tuple[str, ...] = EXCLUDED_SITES

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def at(self, as_of: dt.datetime) -> "RunSettings":
        return replace(self, as_of=as_of)


def run_settings(spark: SparkSession) -> RunSettings:
    """Settings of the current run, read from ``spark.prognos.*`` options.

    ``spark.prognos.asOf`` holds the run time as ISO text and
    ``spark.prognos.exclude`` a comma-separated list of excluded site names.
    """
    settings = RunSettings()
    as_of = spark.conf.get("spark.prognos.asOf", None)
    if as_of:
        settings = replace(settings, as_of=dt.datetime.fromisoformat(as_of))
    exclude = spark.conf.get("spark.prognos.exclude", None)
    if exclude is not None:
        settings = replace(settings, exclude=tuple(n for n in exclude.split(",") if n))
    return settings


def feeds_end(spark: SparkSession) -> dt.datetime:
    """The moment up to which the feeds are known, ``spark.prognos.feedsEnd`` as ISO text."""
    end = spark.conf.get("spark.prognos.feedsEnd", None)
    return dt.datetime.fromisoformat(end) if end else SNAPSHOT_TAKEN
