"""Streams across a restart: input arrives in two parts, newer rows first, and
the query is stopped and started again in between."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from prognos import jobs
from prognos.operators.versions import latest_single
from prognos.plans.feeds import feed_last_run
from prognos.plans.sales import daily_sales_totals
from prognos.schemas import FEEDS
from prognos.sources import load_table
from prognos.streaming.jobs import CURRENT_FORECAST_SCHEMA
from prognos.streaming.silence import SILENCE_SCHEMA, silent_feed_alerts
from prognos.streaming.table import VersionedTable


def two_parts(df, order_col):
    """Split a table at the median of ``order_col``: the newer part arrives first."""
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0] if order_col == "id" else None
    if cut is None:
        cut = df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    return df.where(F.col(order_col) >= cut), df.where((F.col(order_col) < cut) | F.col(order_col).isNull())


@pytest.fixture()
def landing(spark, sf0001):
    """A fresh landing folder with the static tables the streams join with."""
    root = tempfile.mkdtemp(prefix="prognos-landing-")
    for name in ("monitored_restaurants", "restaurants"):
        load_table(spark, sf0001, name).write.parquet(f"{root}/{name}.parquet")
    return root


def land(df, root, name, mode="append"):
    df.write.mode(mode).parquet(f"{root}/{name}.parquet")


def keyed(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda row: tuple((v is None, str(v)) for v in row))


def test_alert_stream_no_loss_no_repeat(spark, sf0001, landing):
    preds = load_table(spark, sf0001, "predictions")
    newer, older = two_parts(preds, "id")
    land(newer, landing, "predictions")
    jobs.unusual_forecasts_stream(spark, landing).count()
    land(older, landing, "predictions")
    alerts = jobs.unusual_forecasts_stream(spark, landing)
    expected = jobs.unusual_forecasts_stream(spark, sf0001)
    assert alerts.count() == alerts.select("id").distinct().count()
    assert keyed(alerts, ["id"]) == keyed(expected, ["id"])


def test_override_stream_no_loss_no_repeat(spark, sf0001, landing):
    ov = load_table(spark, sf0001, "user_predictions")
    newer, older = two_parts(ov, "created_at")
    land(newer, landing, "user_predictions")
    jobs.override_alert_stream(spark, landing).count()
    land(older, landing, "user_predictions")
    got = jobs.override_alert_stream(spark, landing)
    assert got.count() == got.select("id").distinct().count()
    assert keyed(got, ["id"]) == keyed(jobs.override_alert_stream(spark, sf0001), ["id"])


def test_daily_sales_stream_updates_late_days_in_place(spark, sf0001, landing):
    sales = load_table(spark, sf0001, "sales_data")
    newer, older = two_parts(sales, "loaded_at")
    land(newer, landing, "sales_data")
    jobs.daily_sales_stream(spark, landing).count()
    land(older, landing, "sales_data")
    got = jobs.daily_sales_stream(spark, landing)
    cols = ["restaurant", "gastronomic_day", "total_net", "total_gross", "batches"]
    assert keyed(got, cols) == keyed(daily_sales_totals(sales), cols)


def test_feed_freshness_stream_late_rows_never_lower(spark, sf0001, landing):
    for feed, table in FEEDS:
        df = load_table(spark, sf0001, table)
        newer, older = two_parts(df, "id")
        land(newer, landing, table)
    jobs.feed_freshness_stream(spark, landing).count()
    for feed, table in FEEDS:
        newer, older = two_parts(load_table(spark, sf0001, table), "id")
        land(older, landing, table)
    got = {r["restaurant"]: r for r in jobs.feed_freshness_stream(spark, landing).collect()}
    last = feed_last_run({f: load_table(spark, sf0001, t) for f, t in FEEDS})
    for r in last.collect():
        if r["restaurant"] in ("Kvern Testkjøkken", "Kvern Demo"):
            assert r["restaurant"] not in got
            continue
        expected = r["last_created_at"].date() if r["last_created_at"] else None
        assert got[r["restaurant"]][r["feed"]] == expected


def test_upsert_stream_and_replayed_batch(spark, sf0001, landing):
    preds = load_table(spark, sf0001, "predictions")
    newer, older = two_parts(preds, "created_at")
    land(newer, landing, "predictions")
    jobs.latest_forecast_upsert(spark, landing).count()
    land(older, landing, "predictions")
    got = jobs.latest_forecast_upsert(spark, landing)
    cols = ["restaurant", "date", "id", "total_gross", "created_at"]
    assert keyed(got, cols) == keyed(latest_single(preds, ties_col=None), cols)

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="prognos-upsert-"), CURRENT_FORECAST_SCHEMA,
                           ["restaurant", "date"], part_by="date")
    batch = latest_single(preds, ties_col=None).select(*cols)
    table.merge(batch, 0)
    once = keyed(table.read(), cols)
    table.merge(batch, 0)
    assert keyed(table.read(), cols) == once


def test_keyed_table_rewrites_only_touched_days(spark):
    import datetime as dt
    import glob
    import os
    from decimal import Decimal

    def rows(*items):
        return spark.createDataFrame(
            [(r, dt.date(2024, 3, day), i, Decimal(g), dt.datetime(2024, 3, 1, 3)) for r, day, i, g in items],
            CURRENT_FORECAST_SCHEMA)

    root = tempfile.mkdtemp(prefix="prognos-keyed-")
    table = VersionedTable(spark, root, CURRENT_FORECAST_SCHEMA, ["restaurant", "date"], part_by="date")
    table.merge(rows(("A", 1, 1, "10.00"), ("A", 2, 2, "20.00"), ("B", 2, 3, "30.00")), 0)
    table.merge(rows(("A", 2, 4, "21.00"), ("C", 3, 5, "50.00")), 1)
    written = sorted(os.path.basename(p) for p in glob.glob(f"{root}/b=000000000001/_part=*"))
    assert written == ["_part=2024-03-02", "_part=2024-03-03"]
    expected = [("A", 1, 1), ("A", 2, 4), ("B", 2, 3), ("C", 3, 5)]

    def state(df):
        return sorted((r["restaurant"], r["date"].day, r["id"]) for r in df.collect())

    assert state(table.read()) == expected
    assert state(table.read(before=1)) == [("A", 1, 1), ("A", 2, 2), ("B", 2, 3)]
    table.merge(rows(("A", 2, 4, "21.00"), ("C", 3, 5, "50.00")), 1)
    assert state(table.read()) == expected
    # A batch folder without _SUCCESS (a write that failed half-way) is not read.
    os.makedirs(f"{root}/b=000000000002/_part=2024-03-01")
    assert state(table.read()) == expected


def test_silence_is_reported_by_a_timer_and_corrected_by_a_late_row(spark, tmp_path):
    """A live clock, with silences of six seconds: no row arrives between the first look and the alert."""
    start = dt.datetime.now().replace(microsecond=0)
    schema, rows = "restaurant string, created_at timestamp_ntz", f"{tmp_path}/rows"

    def arrive(*seconds):
        spark.createDataFrame([("A", start + dt.timedelta(seconds=s)) for s in seconds], schema).write.mode("append").parquet(rows)

    def watch():
        feed = spark.readStream.schema(schema).parquet(rows)
        return silent_feed_alerts({"daily": feed}, table, f"{tmp_path}/checkpoint", dt.timedelta(seconds=6), "1 second")

    def told():
        return sorted(tuple(int((t - start).total_seconds()) if t else None for t in r[2:]) for r in table.read().where("quiet_since is not null").collect())

    def wait_for(expected):
        end = time.time() + 60
        while told() != expected and time.time() < end:
            time.sleep(0.5)
        assert told() == expected

    table = VersionedTable(spark, f"{tmp_path}/table", SILENCE_SCHEMA, ["feed", "restaurant"])
    arrive(-20, 20)
    query = watch()
    wait_for([(-20, -14, 20)])
    batches = len(table.batches())
    wait_for([(-20, -14, 20), (20, 26, None)])
    arrive(-14, -8)  # late: the first silence started twelve seconds later
    wait_for([(-8, -2, 20), (20, 26, None)])
    query.stop()
    assert batches < len(table.batches())
    arrive(-2, 4, 10, 16)
    query = watch()
    wait_for([(20, 26, None)])
    query.stop()
