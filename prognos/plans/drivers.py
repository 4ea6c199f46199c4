"""What moves a site's daily sales: the weekday and the month, each separated from the other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.plans.common import daily_sales

DRIVERS_SCHEMA = "restaurant string, driver string, level int, effect double, days bigint"


def _against_last(values: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A column for each level but the last, which is minus their sum; so the effects of all levels add up to 0."""
    own = (values[:, None] == levels).astype(float)
    return own[:, :-1] - own[:, -1:]


def fit_drivers(cells: pd.DataFrame) -> pd.DataFrame:
    """Least squares over one site's (weekday, month, days, sales) cells; no rows if the data allow several solutions."""
    names, days = ("weekday", "month"), cells["days"].to_numpy(float)
    levels = [np.unique(cells[name]) for name in names]
    parts = [_against_last(cells[name].to_numpy(), own) for name, own in zip(names, levels)]
    design = np.hstack([np.ones((len(cells), 1)), *parts])
    out = pd.DataFrame(columns=["restaurant", "driver", "level", "effect", "days"])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return out
    # A cell's mean, weighted by its days, stands for the days themselves.
    weight = np.sqrt(days)
    found = np.linalg.lstsq(design * weight[:, None], cells["sales"].to_numpy(float) / days * weight, rcond=None)[0]
    rows, at = [("base", 0, found[0], days.sum())], 1
    for name, own in zip(names, levels):
        effects = found[at:at + len(own) - 1]
        at += len(own) - 1
        counted = cells.groupby(name)["days"].sum()
        rows += [(name, level, effect, counted[level]) for level, effect in zip(own, [*effects, -effects.sum()])]
    out = pd.DataFrame(rows, columns=["driver", "level", "effect", "days"])
    return out.assign(restaurant=cells["restaurant"].iloc[0])[["restaurant", "driver", "level", "effect", "days"]]


def sales_drivers(sales: DataFrame) -> DataFrame:
    """A base, an effect for each weekday and one for each month, for every site; the effects of each kind add up to 0.

    Only the number of days and the sum of sales per weekday and month matter for the fit. So Spark reduces each site to
    at most 84 rows, whatever the length of its history, and each site is solved on its own.
    """
    days = daily_sales(sales.where(F.col("restaurant").isNotNull())).where("sales is not null")
    cells = days.groupBy("restaurant", (F.weekday("gastronomic_day") + 1).alias("weekday"), F.month("gastronomic_day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("sales").cast("double").alias("sales"))
    return cells.groupBy("restaurant").applyInPandas(fit_drivers, DRIVERS_SCHEMA)
