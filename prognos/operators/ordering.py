"""Serial numbers (1..n) over a total order, without one task seeing all rows.

Rows are numbered within groups of a leading sort key, and each group adds the
number of rows of all groups before it. Only the per-group counts, one row per
group, are brought together to compute those offsets, so the work of any task
is bounded by the largest group rather than by the whole result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_serial(df: DataFrame, group_by: Sequence[str], group_order: Sequence[Column],
                within: Sequence[Column], name: str = "sn", restart_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based position in the order ``group_order`` then ``within``.

    ``group_order`` sorts the ``group_by`` columns (it may refer to no other
    column); ``within`` orders rows inside a group. NULL group values form a
    group of their own. Numbering starts again at 1 for every value of the
    ``restart_by`` columns, which must be among ``group_by``.
    """
    counts = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*restart_by) if restart_by else Window
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in group_by],
        F.coalesce(F.sum("_n").over(running.orderBy(*group_order)
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = df.withColumn("_local", F.row_number().over(Window.partitionBy(*group_by).orderBy(*within)))
    cond = [numbered[c].eqNullSafe(offsets[f"_o_{c}"]) for c in group_by]
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(*[numbered[c] for c in df.columns],
                         (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))
