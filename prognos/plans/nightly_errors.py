"""A table of daily sales, forecasts and errors that is kept current night by night.

Each night brings rows that weren't known the night before: sales, some of them days late, and new forecast versions.
They are summed up per site and day first, and then added to what the table holds. Old facts are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.functions import periods as P

KEYS = ["restaurant", "day"]
VERSION = (T.StructType().add("issued_at", T.TimestampNTZType()).add("id", T.LongType())
           .add("amount", T.DecimalType(18, 2)))
#: ``version`` is the forecast in force; a later one replaces it.
TABLE_SCHEMA = (T.StructType().add("restaurant", "string").add("day", "date").add("sales", T.DecimalType(28, 2))
                .add("version", VERSION).add("first_run", "date").add("last_change", "date").add("changes", "long"))
NEWS_SCHEMA = (T.StructType().add("restaurant", "string").add("day", "date").add("new_sales", T.DecimalType(28, 2))
               .add("new_version", VERSION).add("run_date", "date"))


def first_night(known_at: str, run_time: dt.time) -> Column:
    """The date of the first run at ``run_time`` that knows a row; a row of that very moment is known."""
    rest_of_day = 86_400_000_000 - 1 - (dt.datetime.combine(dt.date.min, run_time) - dt.datetime.min) // dt.timedelta(microseconds=1)
    return F.to_date(F.timestamp_add("MICROSECOND", F.lit(rest_of_day), F.col(known_at)))


def nightly_news(sales: DataFrame, forecasts: DataFrame, nights: list[dt.date], run_time: dt.time,
                 after: dt.datetime | None = None) -> DataFrame:
    """(run_date, restaurant, day, new_sales, new_version): what each of the ``nights``, in order, adds to a site's day.

    Rows known at ``after`` are left out. Without it, the first night brings all that was known before. Rows without a
    site or a time of loading or issue are never known.
    """
    def news(rows: DataFrame, known_at: str, day: str, value: Column) -> DataFrame:
        known = F.col(known_at) <= P.ts_lit(dt.datetime.combine(nights[-1], run_time))
        if after:
            known &= F.col(known_at) > P.ts_lit(after)
        night = F.greatest(first_night(known_at, run_time), P.date_lit(nights[0]))
        return (rows.where(known & F.col("restaurant").isNotNull())
                .groupBy(night.alias("run_date"), "restaurant", F.col(day).alias("day")).agg(value))

    version = F.struct(F.col("created_at").alias("issued_at"), "id", F.col("total_gross").alias("amount"))
    return (news(sales, "loaded_at", "gastronomic_day", F.sum("total_net").cast("decimal(28,2)").alias("new_sales"))
            .join(news(forecasts, "created_at", "date", F.max(version).alias("new_version")), ["run_date", *KEYS], "full"))


def with_news(current: DataFrame, news: DataFrame, night: dt.date) -> DataFrame:
    """The rows of ``current`` after one night's ``news``, those of :func:`nightly_news` for that night.

    A row counts as changed if it is new or if its sales or its forecast amount differ from the night before.
    """
    both = current.join(news, KEYS, "full")
    sales = F.coalesce(F.col("sales") + F.col("new_sales"), "sales", "new_sales").cast("decimal(28,2)")
    version = F.greatest("version", "new_version")
    same = (F.col("first_run").isNotNull() & sales.eqNullSafe(F.col("sales"))
            & version["amount"].eqNullSafe(F.col("version.amount")))
    return both.select(
        *KEYS, sales.alias("sales"), version.alias("version"),
        F.coalesce("first_run", P.date_lit(night)).alias("first_run"),
        F.when(same, F.col("last_change")).otherwise(P.date_lit(night)).alias("last_change"),
        (F.coalesce("changes", F.lit(0)) + F.when(same, 0).otherwise(1)).cast("bigint").alias("changes"))


def error_table(stored: DataFrame) -> DataFrame:
    """The stored table as people read it: with the absolute error in percent of the forecast."""
    sales, forecast = F.col("sales").cast("double"), F.col("version.amount")
    error = F.when(forecast != 0, F.abs((sales - forecast.cast("double")) / forecast.cast("double")) * 100)
    return stored.select(*KEYS, "sales", forecast.alias("forecast"), error.alias("abs_pct_error"),
                         "first_run", "last_change", "changes")


def wrong_rows(stored: DataFrame, sales: DataFrame, forecasts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(restaurant, day) of the rows whose figures differ from those worked out at once from all rows known at ``as_of``."""
    at_once = nightly_news(sales, forecasts, [as_of.date()], as_of.time())
    right = (F.col("sales").eqNullSafe(F.col("new_sales")) & F.col("version").eqNullSafe(F.col("new_version"))
             & F.col("first_run").isNotNull() & F.col("run_date").isNotNull())
    return stored.join(at_once, KEYS, "full").where(~right).select(*KEYS)
