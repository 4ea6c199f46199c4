"""How much reported month-to-date figures changed with data that was loaded later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import metrics as M
from prognos.functions import periods as P
from prognos.operators.sites import SiteList
from prognos.operators.versions import latest_versions
from prognos.plans.common import daily_sales
from prognos.plans.reports import usable_error_pairs


def _first_run(known_at: str, first: dt.date, run_time: dt.timedelta) -> Column:
    """The first run day, from ``first`` on, whose run at ``run_time`` sees a row known since ``known_at``."""
    shifted = F.col(known_at) - F.lit(run_time)
    day = F.to_date(shifted)
    seen = F.when(shifted > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)
    return F.greatest(seen, P.date_lit(first))


def _runs_covering(day: str, first: dt.date, last: dt.date, since: Column | None = None, until: Column | None = None) -> Column:
    """The run days in [first, last] whose month-to-date period holds ``day``: the next day to the 1st of the next month."""
    lo = F.greatest(F.date_add(day, 1), P.date_lit(first), *([since] if since is not None else []))
    hi = F.least(F.date_add(F.last_day(day), 1), P.date_lit(last), *([until] if until is not None else []))
    return F.explode(F.when(lo <= hi, F.sequence(lo, hi)))


def month_error_restatement(sales: DataFrame, forecasts: DataFrame, sites: SiteList, first: dt.date, last: dt.date,
                            run_time: dt.time) -> DataFrame:
    """The month-to-date error of every run day in [first, last]: as reported then, and with all rows loaded since.

    Sales are first added up by the run that saw them first, and of each
    forecast only the versions that were current at some run are kept. Only
    these small rows are fanned out to the run days.
    """
    at = dt.timedelta(hours=run_time.hour, minutes=run_time.minute, seconds=run_time.second,
                      microseconds=run_time.microsecond)
    lo = P.month_to_date(dt.datetime.combine(first, run_time))[0]
    hi = last - dt.timedelta(days=1)
    sales = sites.keep(sales).where(F.col("gastronomic_day").between(P.date_lit(lo), P.date_lit(hi)))
    forecasts = sites.keep(forecasts).where(F.col("date").between(P.date_lit(lo), P.date_lit(hi)))

    loads = (sales.withColumn("seen", _first_run("loaded_at", first, at))
             .groupBy("restaurant", "gastronomic_day", "seen").agg(F.sum("total_net").alias("sales")))
    known_sales = (loads.where("seen is not null")
                   .select("restaurant", "gastronomic_day", "sales",
                           _runs_covering("gastronomic_day", first, last, F.col("seen")).alias("run_date"))
                   .groupBy("run_date", "restaurant", "gastronomic_day").agg(F.sum("sales").alias("sales")))
    issued = forecasts.where("created_at is not null").withColumn("seen", _first_run("created_at", first, at))
    current = latest_versions(issued, ("restaurant", "date", "seen"))
    later = (Window.partitionBy("restaurant", "date").orderBy(F.unix_date("seen"))
             .rangeBetween(1, Window.unboundedFollowing))
    current = current.withColumn("replaced", F.min("seen").over(later))
    until = F.coalesce(F.date_sub("replaced", 1), P.date_lit(last))
    known_forecasts = current.select("restaurant", F.col("date").alias("gastronomic_day"), F.col("total_gross").alias("forecast"),
                                     _runs_covering("date", first, last, F.col("seen"), until).alias("run_date"))
    reported = (known_sales.join(known_forecasts, ["run_date", "restaurant", "gastronomic_day"])
                .where("sales is not null and forecast <> 0")
                .select("run_date", "restaurant", "sales", "forecast", M.abs_pct_error("sales", "forecast").alias("error"),
                        F.lit("reported").alias("side")))
    final = usable_error_pairs(daily_sales(sales), latest_versions(forecasts)).select(
        _runs_covering("gastronomic_day", first, last).alias("run_date"), "restaurant", "sales", "forecast", "error",
        F.lit("final").alias("side"))

    def figures(side: str) -> list[Column]:
        def own(column: str) -> Column:
            return F.when(F.col("side") == side, F.col(column))

        return [F.sum(own("sales")).cast("decimal(28,2)").alias(f"{side}_sales"),
                F.sum(own("forecast")).cast("decimal(28,2)").alias(f"{side}_forecast"),
                M.round_half_even(F.avg(own("error")), 2).cast("decimal(38,2)").alias(f"{side}_error")]

    out = reported.unionByName(final).groupBy("run_date", "restaurant").agg(*figures("reported"), *figures("final"))
    to_date = F.date_sub("run_date", 1)
    return out.select("run_date", "restaurant", F.trunc(to_date, "month").alias("from_date"), to_date.alias("to_date"),
                      *[c for c in out.columns if c not in ("run_date", "restaurant")])
