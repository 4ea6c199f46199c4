"""The daily digest: the seven reports of one run as one long table.

Each report row becomes one digest row carrying the row as a JSON payload, so
the digest has a single fixed schema whatever the reports contain. Sections
keep the order in which the monitoring mail always presented them.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.operators.ordering import with_serial
from prognos.operators.sites import SiteList
from prognos.plans import reports as R
from prognos.schemas import FEEDS
from prognos.settings import RunSettings

# (section number, report, message shown when the report is empty). Sections
# without a message simply have no rows when their report is empty.
SECTIONS: tuple[tuple[int, str, str | None], ...] = (
    (1, "recent_overrides", "There are no additional user predictions"),
    (2, "opening_hours_changes", "There are currently no changes in opening hours"),
    (3, "feed_freshness", None),
    (4, "month_to_date_error", None),
    (5, "unusual_forecasts",
     "There are currently no unusual predictions that deviate more than 50% since the last prediction"),
    (6, "trailing_sales_vs_forecast", None),
    (7, "forecast_drift", None),
)

DIGEST_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("section_no", T.IntegerType()),
    T.StructField("section", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("restaurant", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("message", T.StringType()),
])


def compute_reports(tables: Mapping[str, DataFrame], settings: RunSettings,
                    sites: SiteList | None = None) -> dict[str, DataFrame]:
    """The seven reports of one run, all with the same ``as_of`` and site list."""
    sites = sites or SiteList(tables["monitored_restaurants"])
    as_of = settings.as_of
    return {
        "feed_freshness": R.feed_freshness({feed: tables[t] for feed, t in FEEDS}, settings.exclude),
        "opening_hours_changes": R.opening_hours_changes(
            tables["opening_hours"], tables["opening_hours_baseline"], tables["restaurants"], sites),
        "unusual_forecasts": R.unusual_forecasts(tables["predictions"], sites, as_of),
        "forecast_drift": R.forecast_drift(tables["predictions"], sites, as_of),
        "trailing_sales_vs_forecast": R.trailing_sales_vs_forecast(tables["sales_data"], tables["predictions"], sites),
        "recent_overrides": R.recent_overrides(tables["user_predictions"], sites, as_of),
        "month_to_date_error": R.month_to_date_error(tables["sales_data"], tables["predictions"], sites, as_of),
    }


def payload(df: DataFrame) -> F.Column:
    """The row's columns other than ``sn`` as a JSON object.

    Timestamps are written in their SQL text form (``2026-11-30 03:10:16``),
    dates as ``yyyy-MM-dd``, amounts as JSON numbers and NULL fields as
    ``null``, so every payload has the same keys within a section.
    """
    fields = []
    for f in df.schema.fields:
        if f.name == "sn":
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = c.cast("string")
        fields.append(c.alias(f.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _numbered(name: str, report: DataFrame, sites: SiteList) -> DataFrame:
    """The report with a ``row_no`` following the report's own order."""
    if "sn" in report.columns:
        return report.withColumn("row_no", F.col("sn"))
    positioned = sites.with_position(report)
    if name == "month_to_date_error":
        # One row per monitored site: numbering by position is bounded by the site list.
        return positioned.withColumn("row_no", F.row_number().over(Window.orderBy("site_pos")).cast("bigint"))
    within = [F.col(c).asc_nulls_last() for c in report.columns]
    return with_serial(positioned, ["site_pos"], [F.col("site_pos").asc()], within, name="row_no")


def section_rows(section_no: int, name: str, report: DataFrame, sites: SiteList, run_date: dt.date,
                 message: str | None) -> DataFrame:
    numbered = _numbered(name, report, sites)
    rows = numbered.select(
        F.lit(run_date.isoformat()).cast("date").alias("run_date"),
        F.lit(section_no).cast("int").alias("section_no"), F.lit(name).alias("section"),
        F.col("row_no").cast("bigint").alias("row_no"), F.col("restaurant"),
        payload(report).alias("payload"), F.lit(None).cast("string").alias("message"))
    if message is None:
        return rows
    empty = rows.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    placeholder = empty.select(
        F.lit(run_date.isoformat()).cast("date").alias("run_date"),
        F.lit(section_no).cast("int").alias("section_no"), F.lit(name).alias("section"),
        F.lit(0).cast("bigint").alias("row_no"), F.lit(None).cast("string").alias("restaurant"),
        F.lit(None).cast("string").alias("payload"), F.lit(message).alias("message"))
    return rows.unionByName(placeholder)


def assembled(reports: Mapping[str, DataFrame], sites: SiteList, run_date: dt.date) -> DataFrame:
    """All seven sections of one run as rows of ``DIGEST_SCHEMA``."""
    parts = [section_rows(no, name, reports[name], sites, run_date, message) for no, name, message in SECTIONS]
    return functools.reduce(DataFrame.unionByName, parts)


def daily_digest(tables: Mapping[str, DataFrame], settings: RunSettings) -> DataFrame:
    """The digest of one run as a single plan over the tables."""
    sites = SiteList(tables["monitored_restaurants"])
    return assembled(compute_reports(tables, settings, sites), sites, settings.today)


def as_of_view(tables: Mapping[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """The tables as they stood at ``as_of``: rows issued, entered or loaded later are hidden.

    Rows whose issue time is unknown (NULL) cannot be placed in time and are
    hidden as well. Tables without a time column are taken as they are.
    """
    from prognos.functions.periods import ts_lit
    cut = ts_lit(as_of)
    out = dict(tables)
    for name in ("predictions", "predictions_by_hour", "supergroup_predictions", "product_mix_predictions",
                 "type_predictions", "user_predictions"):
        out[name] = tables[name].where(F.col("created_at") <= cut)
    out["sales_data"] = tables["sales_data"].where(F.col("loaded_at") <= cut)
    return out
