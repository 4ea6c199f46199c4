"""Exact quantiles of a column of any length."""

from __future__ import annotations

from collections.abc import Sequence
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.operators.ordering import with_serial


def pooled_quantiles(df: DataFrame, value: str, at: Sequence[float], steps_per_unit: int = 1000) -> list[float | None]:
    """The quantiles ``at`` of a numeric column, interpolated linearly between neighbouring ranks; None for no rows.

    The values are numbered within narrow bands, so no task sorts or holds all of them, and only those at the wanted ranks
    reach the driver. ``df`` should be a stored table, since it is read several times. NULL values don't count.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("value"))
    last = values.count() - 1
    if last < 0:
        return [None] * len(at)
    band = F.floor(F.greatest(F.least("value", F.lit(1000.0)), F.lit(-1000.0)) * steps_per_unit)
    ranks = {floor(q * last) + more for q in at for more in (0, 1)}
    numbered = with_serial(values.withColumn("band", band), ["band"], [F.col("band")], [F.col("value")], name="place")
    found = dict(numbered.where((F.col("place") - 1).isin(*ranks)).select(F.col("place") - 1, "value").collect())
    out = []
    for q in at:
        low, part = floor(q * last), q * last - floor(q * last)
        out.append(found[low] + (found[low + 1] - found[low]) * part if part else found[low])
    return out
