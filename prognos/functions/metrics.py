"""Percentages, rounding and labels as built-in column expressions.

All arithmetic stays in exact decimals until the last step. Spark runs with
ANSI mode, so a plain ``/`` by zero raises; every ratio goes through
``try_divide`` and yields NULL for a zero or NULL denominator.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed into DECIMAL(28,2). Before a division they are narrowed
# to DECIMAL(20,2) (room for 10^18 kroner) so that the quotient keeps 17
# fractional digits instead of 9 and later rounding acts on an exact value.
_RATIO_OPERAND = "decimal(20,2)"


def _operand(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(_RATIO_OPERAND)


def pct_change(new: Column | str, base: Column | str) -> Column:
    """(new - base) / base * 100, exact; NULL if either is NULL or base is 0."""
    n, b = _operand(new), _operand(base)
    return F.try_divide(n - b, b) * F.lit(100)


def pct_of(num: Column, den: Column | str) -> Column:
    """num / den * 100, exact; NULL if either is NULL or den is 0."""
    return F.try_divide(_operand(num), _operand(den)) * F.lit(100)


def abs_pct_error(actual: Column | str, forecast: Column | str) -> Column:
    """|(actual - forecast) / forecast| * 100: the error relative to the forecast."""
    return F.abs(pct_change(actual, forecast))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero, as SQL ROUND does on exact numerics."""
    return F.round(c, scale)


def round_half_even(c: Column, scale: int = 2) -> Column:
    """Round half to even (banker's rounding) on an exact decimal."""
    return F.bround(c, scale)


def round_double_half_even(c: Column, scale: int = 2) -> Column:
    """Round a double the way array libraries do: scale, round half to even, unscale."""
    factor = float(10 ** scale)
    return F.rint(c.cast("double") * F.lit(factor)) / F.lit(factor)


def as_text_2dp(c: Column) -> Column:
    """A number as text with exactly two decimals ('0.13', '-50.00')."""
    return c.cast("decimal(38,2)").cast("string")


# Trend labels of the forecast drift report.
NO_DATA, INCREASING, DECREASING, STABLE = "No Data", "Increasing", "Decreasing", "Stable"


def trend_label(mean: Column) -> Column:
    """Label the sign of a mean change; NULL means there was nothing to average."""
    return (F.when(mean.isNull(), F.lit(NO_DATA))
            .when(mean > 0, F.lit(INCREASING))
            .when(mean < 0, F.lit(DECREASING))
            .otherwise(F.lit(STABLE)))


def beyond(c: Column | str, threshold: float) -> Column:
    """Strictly outside ±threshold.

    Written as an OR of comparisons with exact decimal literals, so the column
    is not wrapped in a cast and the predicate is pushed into parquet scans.
    """
    col = F.col(c) if isinstance(c, str) else c
    limit = Decimal(str(threshold))
    return (col > F.lit(limit)) | (col < F.lit(-limit))
