"""Comparing a live table with a frozen copy of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_missing_from(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose tuple over ``cols`` equals no tuple of ``other``.

    NULL matches NULL and the multiplicity of ``df`` is kept, which is neither
    ``exceptAll`` nor ``subtract``. The null-safe equalities stay an equi join
    (hash or sort-merge on the tuple), never a nested loop. ``other`` is
    reduced to its distinct tuples first, which a partial aggregate does
    before the shuffle.
    """
    right = other.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = [df[c].eqNullSafe(right[f"_r_{c}"]) for c in cols]
    return df.join(right, cond, "left_anti")
