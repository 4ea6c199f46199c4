"""Where most of the error in product forecasts comes from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.plans.breakdowns import product_days

FIXED = ("company", "restaurant", "weekday", "product_group")


def error_cells(forecasts: DataFrame, product_sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Forecast and absolute error in pieces, per company, site, weekday (1 = Monday) and product group."""
    company = restaurants.groupBy(F.col("name").alias("restaurant")).agg(F.min_by("company", "id").alias("company"))
    days = product_days(forecasts, product_sales).where("quantity > 0").join(company, "restaurant")
    return days.groupBy("company", "restaurant", (F.weekday("date") + 1).alias("weekday"), "product_group").agg(
        F.sum("quantity").alias("forecast"), F.sum(F.abs(F.col("sold") - F.col("quantity"))).cast("bigint").alias("error"))


def error_hot_spots(cells: DataFrame, store: Callable[[DataFrame, str], DataFrame], count: int = 50) -> DataFrame:
    """The slices of the chain whose forecasts are worse than those of everything around them, greatest excess first.

    A slice fixes some of the four columns and leaves the others open (NULL). It is a hot spot if its error rate is higher
    than the overall one and than that of each slice that fixes only some of its columns. ``excess`` is its error beyond
    the overall rate. All slices tied with the last one are returned. ``cells`` is a stored result of ``error_cells``;
    ``store`` writes a table under a name and reads it back.

    No slice has more excess than those of its cells that are worse than average add up to. With that bound, the hot spots
    with one fixed column rule out most slices before any are compared with each other. A slice that stays keeps all
    slices around it too, so each level only has to be compared with the one before, which hands on its highest rate.
    """
    sums = cells.agg(F.sum("error"), F.sum("forecast")).first()
    overall = sums[0] / sums[1] if sums[1] else 0.0
    excess = F.col("error") - F.col("forecast") * F.lit(overall)
    slices = cells.withColumn("worse", F.greatest(excess, F.lit(0.0))).cube(*FIXED).agg(
        F.grouping_id().alias("open"), F.sum("forecast").alias("forecast"), F.sum("error").alias("error"), F.sum("worse").alias("reach"))
    slices = store(slices.withColumn("excess", excess).withColumn("rate", F.col("error") / F.col("forecast")), "slices")

    fixed = len(FIXED) - F.bit_count("open")
    single = slices.where((fixed == 1) & (F.col("rate") > overall)).orderBy(F.desc("excess")).select("excess").limit(count).collect()
    least = single[-1].excess * (1 - 1e-9) if len(single) == count else 0.0
    slices = slices.where((F.col("reach") > 0) & (F.col("reach") >= least))

    above = slices.where(fixed == 0).withColumn("highest", F.lit(overall))
    spots = []
    for level in range(1, len(FIXED) + 1):
        rows = slices.where(fixed == level)
        around = F.array(*[F.when(F.col("open").bitwiseAND(bit) == 0, F.struct(
            F.col("open").bitwiseOR(bit).alias("open"), *[(F.lit(None).cast(rows.schema[c].dataType) if c == name else F.col(c)).alias(c) for c in FIXED]))
            for name, bit in zip(FIXED, (8, 4, 2, 1))])
        wider = rows.select("*", F.explode(F.filter(around, lambda x: x.isNotNull())).alias("wider"))
        same = [F.col(f"wider.{c}").eqNullSafe(F.col(f"above.{c}")) for c in ("open", *FIXED)]
        compared = wider.join(above.alias("above"), same).groupBy(*[rows[c] for c in rows.columns]).agg(F.max("above.highest").alias("before"))
        compared = store(compared, f"level_{level}")
        spots.append(compared.where("rate > before"))
        above = compared.withColumn("highest", F.greatest("rate", "before"))
    found = spots[0]
    for more in spots[1:]:
        found = found.unionByName(more)
    place = F.rank().over(Window.orderBy(F.desc("excess")))
    return found.withColumn("place", place).where(F.col("place") <= count).select(*FIXED, "forecast", "error", "excess")
