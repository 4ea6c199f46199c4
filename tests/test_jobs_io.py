"""Jobs that write: partitions per run, snapshots, baseline refresh and backfill."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from prognos import jobs
from prognos.__main__ import available_jobs
from prognos.operators.sites import SiteList
from prognos.plans import digest as D
from prognos.plans import reports as R
from prognos.schemas import SOURCE_SCHEMAS
from prognos.settings import RunSettings
from prognos.sinks import finished_runs, new_run
from prognos.sources import SchemaMismatch, load_table, load_tables
from prognos.sources.snapshot import snapshot, snapshot_summary, stage_snapshot, table_copy


def mtimes(folder: str) -> dict[str, float]:
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            out[os.path.join(base, f)] = os.path.getmtime(os.path.join(base, f))
    return out


@pytest.fixture()
def run_at(spark):
    """Set the run time of the session for one test."""
    def set_as_of(value: str):
        spark.conf.set("spark.prognos.asOf", value)
    yield set_as_of
    spark.conf.unset("spark.prognos.asOf")


def test_a_digest_stays_readable_after_later_runs(spark, sf0001, run_at):
    run_at("2026-11-29T04:15:00")
    first = jobs.daily_digest(spark, sf0001)
    rows = first.count()
    assert jobs.daily_digest(spark, sf0001).count() == rows
    month = jobs.backfill_digest(spark, sf0001, [dt.date(2026, 11, 28), dt.date(2026, 11, 29)])
    stored = month.count()
    jobs.daily_digest(spark, sf0001)
    assert first.count() == rows and month.count() == stored


def test_a_stopped_write_leaves_the_previous_run_current(spark):
    table = tempfile.mkdtemp(prefix="prognos-runs-") + "/table"
    done, stopped = new_run(table, "key"), new_run(table, "key")
    spark.range(3).write.parquet(done)
    os.makedirs(stopped)
    open(f"{stopped}/part-unfinished", "w").close()
    assert finished_runs(spark, table, "key") == [done]


def test_snapshot_and_report_tables_run_side_by_side(spark, sf0001, run_at):
    run_at("2026-11-27T04:15:00")
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(job, spark, sf0001) for job in (jobs.source_snapshot_load, jobs.report_tables_write)]
        assert [run.result().count() for run in runs] == [11, 7]


def test_report_tables_count_what_the_reports_hold(spark, sf0001):
    written = {r["report"]: r["rows"] for r in jobs.report_tables_write(spark, sf0001).collect()}
    assert written["unusual_forecasts"] == jobs.unusual_forecasts(spark, sf0001).count()
    assert written["forecast_drift"] == jobs.forecast_drift(spark, sf0001).count()
    assert len(written) == 7


def test_snapshot_copies_unchanged_and_resumes(spark, sf0001):
    root = tempfile.mkdtemp(prefix="prognos-snap-")
    # An unfinished copy of one table, as a stopped run leaves it.
    os.makedirs(f"{root}/restaurants.parquet")
    open(f"{root}/restaurants.parquet/part-unfinished", "w").close()
    copied = stage_snapshot(spark, sf0001, root)
    assert len(copied) == 11
    before = mtimes(root)
    assert stage_snapshot(spark, sf0001, root) == []
    assert mtimes(root) == before
    summary = {r["table_name"]: r["row_count"] for r in snapshot_summary(load_tables(spark, root)).collect()}
    for name, count in summary.items():
        assert count == load_table(spark, sf0001, name).count()


def own_source(folder: str) -> str:
    """A copy of the tables that a test may change."""
    source = tempfile.mkdtemp(prefix="prognos-source-") + "/tables"
    shutil.copytree(folder, source, copy_function=shutil.copyfile)
    os.chmod(source, 0o755)
    return source


def test_a_restarted_snapshot_copies_only_what_is_missing_or_changed(spark, sf0001):
    source = own_source(sf0001)
    copies = tempfile.mkdtemp(prefix="prognos-copies-")
    ten = snapshot(spark, source, copies, tuple(SOURCE_SCHEMAS)[:10])  # a run that stopped before its last table
    before = mtimes(copies)
    every = snapshot(spark, source, copies)
    assert {name: every[name] for name in ten} == ten and len(every) == 11
    assert {os.path.relpath(path, copies).split("/")[0] for path in set(mtimes(copies)) - set(before)} == {"monitored_restaurants"}
    os.utime(f"{source}/restaurants.parquet", (1, 1))
    assert {name for name, copy in snapshot(spark, source, copies).items() if copy != every[name]} == {"restaurants"}


def test_a_table_that_changes_while_it_is_copied_is_copied_again(spark, sf0001, monkeypatch):
    source, copies, loads = own_source(sf0001), tempfile.mkdtemp(prefix="prognos-copies-"), []

    def changing(*args):
        rows = load_table(*args)
        if len(loads) < 1:
            os.utime(f"{source}/restaurants.parquet", (len(loads) + 1, 1))
        loads.append(args)
        return rows

    monkeypatch.setattr("prognos.sources.snapshot.load_table", changing)
    copy = table_copy(spark, source, "restaurants", copies)
    assert len(loads) == 2 and table_copy(spark, source, "restaurants", copies) == copy and len(loads) == 2


def test_numbering_and_empty_sections_read_only_stored_reports(spark, sf0001):
    tables, settings = jobs.run_tables(spark, sf0001), RunSettings()
    sites = SiteList(tables["monitored_restaurants"])
    reports = jobs._stored_reports(spark, sf0001, D.compute_reports(tables, settings, sites))
    files = {path.split("/snapshots/")[-1].split("/")[0] for path in D.assembled(reports, sites, settings.today).inputFiles()
             if "/reports/" not in path}
    assert files == {"monitored_restaurants"}


def test_command_line_offers_only_jobs_that_return_tables():
    offered = available_jobs()
    assert {"daily_digest", "sales_outages"} <= set(offered)
    assert not {"baseline_table", "digest_key", "digest_table", "run_snapshot", "run_tables"} & set(offered)


def test_schema_mismatch_fails_the_load(spark):
    root = tempfile.mkdtemp(prefix="prognos-bad-")
    spark.range(2).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("name")).write.parquet(
        f"{root}/restaurants.parquet")
    with pytest.raises(SchemaMismatch, match="id is string"):
        load_table(spark, root, "restaurants")
    spark.range(2).select(F.lit(1).alias("site_pos")).write.parquet(f"{root}/monitored_restaurants.parquet")
    with pytest.raises(SchemaMismatch, match="missing column restaurant"):
        load_table(spark, root, "monitored_restaurants")


def test_preload_loads_every_table_once_and_keeps_the_schema_check(spark, sf0001):
    t = load_tables(spark, sf0001).preload()
    first = {name: t[name] for name in t}
    assert all(t.preload()[name] is first[name] for name in t)
    assert t["predictions"].columns == load_table(spark, sf0001, "predictions").columns
    root = tempfile.mkdtemp(prefix="prognos-bad-")
    spark.range(2).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("name")).write.parquet(
        f"{root}/restaurants.parquet")
    with pytest.raises(SchemaMismatch, match="id is string"):
        load_tables(spark, root).preload(["restaurants"])


def test_baseline_refresh_accepts_all_changes(spark, sf0001):
    t = load_tables(spark, sf0001)
    assert R.opening_hours_changes(t["opening_hours"], t["opening_hours_baseline"], t["restaurants"],
                                   SiteList(t["monitored_restaurants"])).count() > 0
    new_baseline = jobs.opening_hours_baseline_refresh(spark, sf0001)
    assert sorted(map(tuple, new_baseline.collect())) == sorted(map(tuple, t["opening_hours"].collect()))
    assert R.opening_hours_changes(t["opening_hours"], new_baseline, t["restaurants"],
                                   SiteList(t["monitored_restaurants"])).count() == 0


def test_refreshed_baseline_is_read_when_chosen(spark, sf0001):
    jobs.opening_hours_baseline_refresh(spark, sf0001)
    assert jobs.opening_hours_changes(spark, sf0001).count() > 0
    spark.conf.set("spark.prognos.refreshedBaseline", "true")
    try:
        assert jobs.opening_hours_changes(spark, sf0001).count() == 0
    finally:
        spark.conf.unset("spark.prognos.refreshedBaseline")


def test_backfill_skips_only_days_made_from_the_same_settings_and_files(spark, sf0001):
    source = own_source(sf0001)
    days = [dt.date(2026, 11, 27), dt.date(2026, 11, 28)]

    def runs() -> list[str]:
        return finished_runs(spark, jobs.digest_table(spark, source), jobs.digest_key(spark, source))

    jobs.backfill_digest(spark, source, days[:1])
    first = runs()
    rows = jobs.backfill_digest(spark, source, days)
    assert {r[0] for r in rows.select("run_date").distinct().collect()} == set(days)
    assert len(runs()) == 2 and runs()[1:] == first
    jobs.backfill_digest(spark, source, days)
    assert len(runs()) == 2
    fresh = rows.where("section = 'feed_freshness'").count()
    spark.conf.set("spark.prognos.exclude", "")
    try:
        assert jobs.backfill_digest(spark, source, days).where("section = 'feed_freshness'").count() > fresh
    finally:
        spark.conf.unset("spark.prognos.exclude")
    os.utime(f"{source}/predictions.parquet", (1, 1))
    assert runs() == []
