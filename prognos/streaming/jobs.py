"""Streaming monitors: feed freshness, alerts, daily sales and current forecasts.

Each function starts a streaming query over file-stream sources and returns
it; ``run_available`` drives a query until all data available at start is
processed, which is how the batch jobs use them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prognos.operators.sites import SiteList, not_excluded
from prognos.streaming.table import VersionedTable

FRESHNESS_SCHEMA = T.StructType([T.StructField("restaurant", T.StringType())] + [
    T.StructField(n, T.DateType()) for n in ("daily", "hourly", "supergroup", "product_mix", "type")])

DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("restaurant", T.StringType()), T.StructField("gastronomic_day", T.DateType()),
    T.StructField("total_net", T.DecimalType(28, 2)), T.StructField("total_gross", T.DecimalType(28, 2)),
    T.StructField("batches", T.LongType())])

CURRENT_FORECAST_SCHEMA = T.StructType([
    T.StructField("restaurant", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("id", T.LongType()), T.StructField("total_gross", T.DecimalType(18, 2)),
    T.StructField("created_at", T.TimestampNTZType())])


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything and stopped; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, trigger_once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


def feed_freshness_stream(feeds: Mapping[str, DataFrame], exclude: Sequence[str], table: VersionedTable,
                          checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep, per site, the newest issue date of every feed while feed rows arrive.

    The maxima live in the query's state store (one row per site), so a row
    arriving late can never lower a value; each micro-batch emits only the
    sites it changed and those rows replace their old ones in ``table``.
    """
    names = list(feeds)
    parts = [df.where(not_excluded("restaurant", exclude)).select(
        "restaurant", *[(F.col("created_at") if n == name else F.lit(None).cast("timestamp_ntz")).alias(n)
                        for n in names]) for name, df in feeds.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    latest = union.groupBy("restaurant").agg(*[F.max(n).alias(n) for n in names])
    dated = latest.select("restaurant", *[F.to_date(n).alias(n) for n in names])
    return _start(dated, checkpoint, trigger_once, foreach_batch=lambda b, i: table.merge(b, i))


def forecast_alert_stream(forecasts: DataFrame, sites: SiteList, path: str, checkpoint: str,
                          threshold: float = 50.0, trigger_once: bool = True) -> StreamingQuery:
    """Append one alert per arriving forecast version of a monitored site whose
    stored change lies strictly beyond ±threshold. The file sink commits each
    micro-batch exactly once."""
    from prognos.functions.metrics import beyond
    alerts = (sites.keep(forecasts).where(beyond("percentage_difference", threshold))
              .select("id", "restaurant", "date", "created_at", "total_gross", "percentage_difference"))
    return _start(alerts, checkpoint, trigger_once, path=path)


def override_alert_stream(overrides: DataFrame, sites: SiteList, path: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Forward every manual override of a monitored site, exactly once."""
    rows = sites.keep(overrides).select("id", "date", "restaurant", F.col("total_gross").alias("user_prediction"),
                                        "comment", "created_at")
    return _start(rows, checkpoint, trigger_once, path=path)


def daily_sales_stream(sales: DataFrame, table: VersionedTable, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Per-site daily sales totals kept current while POS batches arrive.

    No watermark: a batch for an old business day updates that day whenever
    it arrives. The state holds one row per site and day.
    """
    totals = (sales.groupBy("restaurant", "gastronomic_day")
              .agg(F.sum("total_net").alias("total_net"), F.sum("total_gross").alias("total_gross"),
                   F.count(F.lit(1)).alias("batches")))
    return _start(totals, checkpoint, trigger_once, foreach_batch=lambda b, i: table.merge(b, i))


def _newer_wins(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per key keep the row with the greater (created_at, id), stored or arriving."""
    both = current.unionByName(updates.select(*current.columns))
    pick = F.max_by(F.struct("id", "total_gross", "created_at"), F.struct("created_at", "id"))
    return (both.groupBy("restaurant", "date").agg(pick.alias("_p"))
            .select("restaurant", "date", "_p.id", "_p.total_gross", "_p.created_at"))


def latest_forecast_upsert(forecasts: DataFrame, table: VersionedTable, checkpoint: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Merge each arriving batch of forecast versions into the table of current forecasts.

    A batch is first reduced to its best version per key, then merged with the
    stored rows by (created_at, id); replaying a batch yields the same table.
    Versions without an issue time never enter.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        best = (batch.where(F.col("created_at").isNotNull())
                .groupBy("restaurant", "date")
                .agg(F.max_by(F.struct("id", "total_gross", "created_at"), F.struct("created_at", "id")).alias("_p"))
                .select("restaurant", "date", "_p.id", "_p.total_gross", "_p.created_at"))
        table.merge(best, batch_id, combine=_newer_wins)

    rows = forecasts.select("restaurant", "date", "id", "total_gross", "created_at")
    return _start(rows, checkpoint, trigger_once, foreach_batch=merge, mode="append")
