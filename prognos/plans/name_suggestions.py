"""Accounts spelt most like the site names that have none."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unknown_names(tables: Iterable[DataFrame], restaurants: DataFrame) -> DataFrame:
    """(unknown_name, plain, rows): names that equal no account exactly, and how many rows use them.

    ``plain`` is the name without outer white space, in lower case.
    """
    names = functools.reduce(DataFrame.unionByName, [t.select(F.col("restaurant").alias("unknown_name")) for t in tables])
    used = names.where("unknown_name is not null").groupBy("unknown_name").agg(F.count(F.lit(1)).alias("rows"))
    known = restaurants.select(F.col("name").alias("unknown_name"))
    return used.join(known, "unknown_name", "left_anti").withColumn("plain", _plain("unknown_name"))


def _plain(name: str):
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def pairs_within(names: DataFrame, accounts: DataFrame, edits: int) -> DataFrame:
    """All pairs of a name and an account that at most ``edits`` inserted, deleted or replaced characters set apart.

    A name is cut into ``edits + 1`` pieces of one width. So many edits leave at least one piece whole, at most ``edits``
    places from where it was. Joining on the pieces therefore finds every pair, and only pairs that share one are compared.
    """
    size = F.length("plain")
    width = F.floor(size / (edits + 1)).cast("int")
    pieces = names.select("unknown_name", F.col("plain").alias("name"), width.alias("width"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("i"))
    pieces = pieces.withColumn("name_at", F.col("i") * F.col("width")).select(
        "unknown_name", "name", "width", "name_at", F.col("name").substr(F.col("name_at") + 1, F.col("width")).alias("piece")).distinct()

    least, most = F.greatest(size - edits, F.lit(0)), size + edits
    widths = F.sequence(F.floor(least / (edits + 1)).cast("int"), F.floor(most / (edits + 1)).cast("int"))
    parts = accounts.select("id", "name", "plain", F.explode(widths).alias("width")).where(F.col("width") <= size)
    places = F.sequence(F.lit(0), F.when(F.col("width") == 0, 0).otherwise(size - F.col("width")))
    parts = parts.withColumn("at", F.explode(places)).select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant"), "plain", "width", "at",
        F.col("plain").substr(F.col("at") + 1, F.col("width")).alias("piece"))

    near = (F.abs(F.col("name_at") - F.col("at")) <= edits) | (F.col("width") == 0)
    met = pieces.join(parts, ["width", "piece"]).where(near & (F.abs(F.length("name") - size) <= edits))
    pairs = met.select("unknown_name", "restaurant_id", "restaurant", "name", "plain").distinct()
    return pairs.select("unknown_name", "restaurant_id", "restaurant", F.levenshtein("name", "plain").alias("distance")).where(
        F.col("distance") <= edits)


def site_name_suggestions(unknown: DataFrame, restaurants: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every unknown name with the accounts at the smallest edit distance from it, ties included.

    ``unknown`` is a stored result of ``unknown_names``; ``store`` writes a table under a name and reads it back. The search
    starts with equal plain names and allows more edits only for names that found nothing, so the few names that resemble
    no account are the only ones compared with most of them.
    """
    accounts = restaurants.select("id", "name", _plain("name").alias("plain")).distinct()
    lengths = unknown.select("plain").unionByName(accounts.select("plain")).agg(F.max(F.length("plain"))).first()
    longest, edits, left, found = lengths[0] or 0, 0, unknown, []
    while True:
        found.append(store(pairs_within(left, accounts, edits), f"within_{edits}"))
        if edits >= longest:
            break
        left = left.join(found[-1], "unknown_name", "left_anti")
        if left.isEmpty():
            break
        edits = min(2 * edits + 2, longest)
    closest = F.rank().over(Window.partitionBy("unknown_name").orderBy("distance"))
    pairs = functools.reduce(DataFrame.unionByName, found).withColumn("place", closest).where("place = 1")
    return pairs.join(unknown, "unknown_name").select("unknown_name", "restaurant_id", "restaurant", "distance", "rows")
