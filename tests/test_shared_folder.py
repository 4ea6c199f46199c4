"""Where jobs keep their tables on a cluster."""

from __future__ import annotations

import os

import pytest

from prognos import jobs
from prognos.session import warehouse_dir

WRITING_JOBS = [
    "challenger_forecast",
    "clean_sales_load",
    "daily_sales_stream",
    "error_hot_spots",
    "daily_digest",
    "digest_backfill",
    "error_quantiles_any_period",
    "feed_freshness_stream",
    "forecast_ranges",
    "forecast_archive",
    "hourly_sales_plan",
    "latest_forecast_upsert",
    "monitoring_cycle",
    "nightly_error_table",
    "opening_hours_baseline_refresh",
    "override_alert_stream",
    "report_tables_write",
    "reconciled_forecasts",
    "silent_feed_alerts",
    "site_name_suggestions",
    "source_snapshot_load",
    "unusual_forecasts_stream",
]


@pytest.fixture()
def cluster(spark, monkeypatch):
    """The session, as it looks on a cluster that shares a checkpoint folder and leaves the rest at Spark's defaults."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    get = type(spark.conf).get
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, *default: settings.get(key) or get(self, key, *default))
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark, settings


class Asked(Exception):
    """A job has asked for the folder of its tables."""


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_job_keeps_its_tables_where_the_cluster_shares_them(cluster, sf0001, monkeypatch, name):
    spark, output_root = cluster[0], jobs.output_root

    def asked(*args):
        raise Asked(output_root(*args))

    monkeypatch.setattr(jobs, "output_root", asked)
    with pytest.raises(Asked) as folder:
        getattr(jobs, name)(spark, sf0001)
    assert str(folder.value).startswith(spark.conf.get("spark.checkpoint.dir") + "/prognos/")


def test_tables_are_written_to_the_shared_folder_and_read_back(cluster, sf0001):
    spark = cluster[0]
    kept = jobs.forecast_archive(spark, sf0001)
    assert kept.count() > 0
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in kept.inputFiles())


def test_a_chosen_warehouse_keeps_its_file_system(cluster):
    spark, settings = cluster
    for chosen in ("file:/shared/tables", "file:///shared/tables/", "hdfs://store/tables"):
        settings["spark.sql.warehouse.dir"] = chosen
        assert warehouse_dir(spark) == chosen.rstrip("/") + "/prognos"
