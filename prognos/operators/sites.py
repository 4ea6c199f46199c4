"""The ordered allow-list of monitored sites, and the deny-list of test sites.

Names are matched exactly as stored: case, spaces and Unicode included. A
name listed twice keeps its first (smallest) position.

Scale: the names stay a table. Only the first and last name in order reach the
driver; they bound every parquet scan, and a semi join then picks the exact
names. The plan is the same for a dozen sites and for a million, and Spark
broadcasts the list only where its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SiteList:
    """Deduplicated allow-list."""

    def __init__(self, monitored: DataFrame):
        self.positions = (monitored
                          .where(F.col("restaurant").isNotNull() & F.col("site_pos").isNotNull())
                          .groupBy("restaurant")
                          .agg(F.min("site_pos").alias("site_pos")))
        self.first, self.last = self.positions.agg(F.min("restaurant"), F.max("restaurant")).first()

    def keep(self, df: DataFrame, col: str = "restaurant") -> DataFrame:
        """Rows of monitored sites only."""
        bounded = df.where(F.col(col).between(F.lit(self.first), F.lit(self.last)))
        return bounded.join(self.positions.select(F.col("restaurant").alias(col)), col, "left_semi")

    def with_position(self, df: DataFrame, col: str = "restaurant") -> DataFrame:
        """Add ``site_pos``; rows of sites not on the list are dropped."""
        return df.join(self.positions.withColumnRenamed("restaurant", col), col, "inner")

    def all_sites(self) -> DataFrame:
        """One row per monitored site: ``restaurant, site_pos``."""
        return self.positions


def not_excluded(col: str | Column, exclude: Sequence[str]) -> Column:
    """Non-NULL names outside the deny-list (exact match)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if exclude:
        cond = cond & ~c.isin(list(exclude))
    return cond

