"""Picking versions out of an append-only, versioned table.

A forecast key such as (restaurant, date) has many versions, one per issue
time. These helpers pick the latest, the first and last, or number them.

Skew: one site may hold a large share of all versions. The latest-version
filter is planned as a window group limit that already trims every input
partition to the top rows of each key before the shuffle, and first/last are
plain aggregates with map-side partial aggregation, so a hot key never ships
all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("restaurant", "date")


def latest_versions(df: DataFrame, keys: Sequence[str] = KEY, order: str = "created_at") -> DataFrame:
    """Rows carrying their key's greatest non-NULL ``order`` value, ties all kept.

    Rows with a NULL ``order`` never qualify, so a key whose values are all
    NULL yields nothing.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.where(F.col(order).isNotNull())
              .withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def latest_single(df: DataFrame, keys: Sequence[str] = KEY, order: str = "created_at",
                  tie_breaker: str = "id", value_cols: Sequence[str] = ("id", "total_gross", "created_at"),
                  ties_col: str | None = "tied_versions") -> DataFrame:
    """One row per key: greatest ``order``, then greatest ``tie_breaker``.

    With ``ties_col`` the result also counts the rows tied on the greatest
    ``order`` value. The rank filter trims before the shuffle; the following
    aggregate reuses the window's partitioning and adds no exchange.
    """
    top = latest_versions(df, keys, order)
    pick = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(tie_breaker))
    aggs = [pick.alias("_pick")]
    if ties_col:
        aggs.append(F.count(F.lit(1)).alias(ties_col))
    out = top.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_pick.{c}").alias(c) for c in value_cols]
    if ties_col:
        cols.append(F.col(ties_col))
    return out.select(*cols)


def version_order(order: str = "created_at", tie_breaker: str = "id") -> Column:
    """Sort key of versions: ``order`` ascending with NULLs last, then ``tie_breaker``.

    As a struct it is totally ordered, which lets min_by/max_by pick the first
    and last version in one aggregation pass.
    """
    return F.struct(F.col(order).isNull(), F.col(order), F.col(tie_breaker))


def first_last(df: DataFrame, value: str = "total_gross", keys: Sequence[str] = KEY,
               order: str = "created_at", tie_breaker: str = "id",
               first_col: str = "first_total_gross", last_col: str = "last_total_gross",
               count_col: str | None = "versions") -> DataFrame:
    """First and last ``value`` of each key in version order; NULL amounts are kept."""
    ordering = version_order(order, tie_breaker)
    aggs = [F.min_by(F.col(value), ordering).alias(first_col),
            F.max_by(F.col(value), ordering).alias(last_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def issue_bucket(order: str = "created_at") -> Column:
    """The issue hour of a version as sortable text; unknown issue times sort last.

    Built from the wall-clock fields of the zone-less timestamp, so bucket
    order equals time order in any session zone.
    """
    return F.coalesce(F.date_format(F.col(order), "yyyy-MM-dd HH"), F.lit("~"))


def version_history(df: DataFrame, value: str = "total_gross", keys: Sequence[str] = KEY,
                    order: str = "created_at", tie_breaker: str = "id") -> DataFrame:
    """Every version numbered 1.. within its key, with the previous ``value``.

    A key is split into buckets by issue hour. Versions are numbered and
    paired with their predecessor inside a bucket; the count and the last
    value of each bucket, one small row per key and hour, then give every
    bucket its offset and the value carried over from the bucket before. So
    the largest sorted group is one key's versions of one hour, however many
    versions the key has in total.
    """
    rows = df.withColumn("_bucket", issue_bucket(order))
    bkeys = [*keys, "_bucket"]
    w = Window.partitionBy(*bkeys).orderBy(F.col(order).asc_nulls_last(), F.col(tie_breaker).asc())
    local = (rows.withColumn("_local", F.row_number().over(w))
                 .withColumn("_prev", F.lag(value).over(w)))
    per_bucket = rows.groupBy(*bkeys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col(value), version_order(order, tie_breaker)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.select(
        *[F.col(k).alias(f"_b_{k}") for k in bkeys],
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_carry"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_versions"))
    cond = [local[k].eqNullSafe(offsets[f"_b_{k}"]) for k in bkeys]
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        (F.col("_offset") + F.col("_local")).cast("bigint").alias("version_no"),
        F.when(F.col("_local") == 1, F.col("_carry")).otherwise(F.col("_prev")).alias(f"previous_{value}"),
        F.col("_versions").cast("bigint").alias("versions"))
