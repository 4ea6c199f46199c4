"""Runnable jobs: each takes a SparkSession and the folder of source tables.

A job loads the tables it needs with their declared schemas, applies the run
settings (``prognos.settings.run_settings``) and returns the result as a lazy
DataFrame. Jobs that write (digest, report tables, snapshots, streams) write
under the session's warehouse folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import periods as P
from prognos.operators.sites import SiteList
from prognos.plans import accuracy as A_
from prognos.plans import breakdowns as B
from prognos.plans import digest as D
from prognos.plans import digest_history as H
from prognos.plans import drivers as DR
from prognos.plans import error_history as EH
from prognos.plans import feeds as FD
from prognos.plans import forecasts as F_
from prognos.plans import hot_spots as HS
from prognos.plans import name_suggestions as N
from prognos.plans import nightly_errors as NE
from prognos.plans import openings as O
from prognos.plans import quality as Q
from prognos.plans import reconciliation as RC
from prognos.plans import reports as R
from prognos.plans import restatement as RS
from prognos.plans import sales as S_
from prognos.plans import sales_plan as SP
from prognos.plans import sites as ST
from prognos.plans import upkeep as U
from prognos.schemas import FEEDS, OPENING_HOURS, PREDICTIONS, PRODUCT_SALES
from prognos.settings import feeds_end, run_settings
from prognos.sinks import days_of, finished_runs, new_run, output_root, read_run, write_run
from prognos.sources import fs, load_tables
from prognos.sources.snapshot import snapshot, snapshot_summary, stage_snapshot
from prognos.sources.tables import Tables, load_table
from prognos.streaming import jobs as SJ
from prognos.streaming.silence import SILENCE_SCHEMA, silent_feed_alerts as watch_feeds
from prognos.streaming.sources import read_stream
from prognos.streaming.table import VersionedTable


def feeds_of(tables) -> dict[str, DataFrame]:
    """The five forecast feeds of a table set, by feed name."""
    return {feed: tables[table] for feed, table in FEEDS}


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return R.feed_freshness(feeds_of(t), s.exclude)


def opening_hours_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = with_chosen_baseline(spark, source_dir, load_tables(spark, source_dir))
    return R.opening_hours_changes(t["opening_hours"], t["opening_hours_baseline"], t["restaurants"],
                                   SiteList(t["monitored_restaurants"]))


def unusual_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return R.unusual_forecasts(t["predictions"], SiteList(t["monitored_restaurants"]), s.as_of)


def forecast_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return R.forecast_drift(t["predictions"], SiteList(t["monitored_restaurants"]), s.as_of)


def trailing_sales_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return R.trailing_sales_vs_forecast(t["sales_data"], t["predictions"], SiteList(t["monitored_restaurants"]))


def recent_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return R.recent_overrides(t["user_predictions"], SiteList(t["monitored_restaurants"]), s.as_of)


def month_to_date_error(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return R.month_to_date_error(t["sales_data"], t["predictions"], SiteList(t["monitored_restaurants"]), s.as_of)


# Forecast history and revisions.

def latest_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.latest_forecast(load_tables(spark, source_dir)["predictions"])


def latest_forecast_single(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.latest_forecast_single(load_tables(spark, source_dir)["predictions"])


def forecast_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.forecast_version_history(load_tables(spark, source_dir)["predictions"])


def first_last_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.first_last_forecast(load_tables(spark, source_dir)["predictions"])


def unusual_forecast_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.unusual_forecast_history(load_tables(spark, source_dir)["predictions"])


def unusual_forecast_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.unusual_forecast_counts(load_tables(spark, source_dir)["predictions"])


def drift_all_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return F_.drift_all_sites(load_tables(spark, source_dir)["predictions"], run_settings(spark).as_of)


def drift_trend_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend labels for every run day from the first of the run's month to the run day."""
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return F_.drift_trend_history(t["predictions"], SiteList(t["monitored_restaurants"]),
                                  s.today.replace(day=1), s.today)


def horizon_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return F_.horizon_coverage_gaps(t["predictions"], SiteList(t["monitored_restaurants"]), s.as_of)


# Sales batches.

def daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return S_.daily_sales_totals(load_tables(spark, source_dir)["sales_data"])


def last_sales_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return S_.last_sales_day(load_tables(spark, source_dir)["sales_data"])


def sales_duplicate_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return S_.sales_duplicate_batches(load_tables(spark, source_dir)["sales_data"])


def late_sales_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return S_.late_sales_loads(load_tables(spark, source_dir)["sales_data"])


def sales_days_without_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return S_.sales_days_without_forecast(t["sales_data"], t["predictions"])


def forecast_days_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return S_.forecast_days_without_sales(t["sales_data"], t["predictions"])


# Feed health.

def feed_last_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.feed_last_run(feeds_of(load_tables(spark, source_dir)))


def feed_run_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.feed_run_days(feeds_of(load_tables(spark, source_dir)))


def feed_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return FD.feed_gap_days(feeds_of(load_tables(spark, source_dir)))


def stale_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    s = run_settings(spark)
    return FD.stale_feeds(feeds_of(load_tables(spark, source_dir)), s.exclude, s.as_of)


# Accuracy of forecasts and overrides.

def daily_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.daily_forecast_error(t["sales_data"], t["predictions"])


def monthly_error_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.monthly_error_history(t["sales_data"], t["predictions"])


def rolling_sales_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.rolling_sales_vs_forecast(t["sales_data"], t["predictions"])


def forecast_error_by_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.forecast_error_by_lead_time(t["sales_data"], t["predictions"])


def first_vs_last_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.first_vs_last_forecast_error(t["sales_data"], t["predictions"])


def latest_override(spark: SparkSession, source_dir: str) -> DataFrame:
    return A_.latest_override(load_tables(spark, source_dir)["user_predictions"])


def override_vs_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.override_vs_forecast(t["user_predictions"], t["predictions"])


def override_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.override_accuracy(t["user_predictions"], t["predictions"], t["sales_data"])


def override_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.override_effect(t["user_predictions"], t["predictions"], t["sales_data"])


def hourly_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.hourly_forecast_error(t["sales_data"], t["predictions_by_hour"])


def error_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.error_quantiles_approx(t["sales_data"], t["predictions"])


def forecast_vs_last_week(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return A_.forecast_vs_last_week(t["sales_data"], t["predictions"])


def month_error_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every run day from the first of the run's month to the run day."""
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return RS.month_error_restatement(t["sales_data"], t["predictions"], SiteList(t["monitored_restaurants"]),
                                      s.today.replace(day=1), s.today, s.as_of.time())


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return B.feed_reconciliation(t["predictions"], _breakdowns(t))


def _breakdowns(tables: Tables) -> dict[str, tuple[DataFrame, str]]:
    return {name: (tables[table], by) for name, table, by in B.BREAKDOWNS}


def product_mix_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    sold = load_table(spark, source_dir, "product_sales", PRODUCT_SALES)
    return B.product_mix_accuracy(load_tables(spark, source_dir)["product_mix_predictions"], sold)


def supergroup_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    t, sold = load_tables(spark, source_dir), load_table(spark, source_dir, "product_sales", PRODUCT_SALES)
    return B.supergroup_accuracy(t["supergroup_predictions"], sold, t["restaurants"])


# Sites and opening hours.

FACT_TABLES = ("sales_data", "predictions", "predictions_by_hour", "supergroup_predictions",
               "product_mix_predictions", "type_predictions", "user_predictions")


def opening_hours_named(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return ST.opening_hours_named(t["opening_hours"], t["restaurants"])


def monitored_site_list(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return ST.monitored_site_list(t["monitored_restaurants"], t["restaurants"])


def unmatched_site_names(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return ST.unmatched_site_names({name: t[name] for name in FACT_TABLES}, t["restaurants"])


def opening_hours_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.opening_hours_timeline(load_tables(spark, source_dir)["opening_hours"])


def sales_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outages up to the day before the run."""
    t, s = load_tables(spark, source_dir), run_settings(spark)
    return O.sales_outages(t["sales_data"], t["opening_hours"], t["restaurants"], s.today - dt.timedelta(days=1))


def opening_hours_changes_all_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return ST.opening_hours_changes_all_sites(t["opening_hours"], t["opening_hours_baseline"], t["restaurants"])


def opening_hours_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return ST.opening_hours_removed(t["opening_hours"], t["opening_hours_baseline"], t["restaurants"])


# Runs that write: snapshot, digest, report tables, backfill and baseline refresh.

def run_snapshot(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """The folders of the copies that a run reads, by table; tables that changed since the last copy are copied first."""
    return snapshot(spark, source_dir, f"{output_root(spark, source_dir)}/snapshots")


def _copied(spark: SparkSession, copies: dict[str, str]) -> Tables:
    with ThreadPoolExecutor(max_workers=len(copies)) as pool:
        frames = dict(zip(copies, pool.map(lambda name: load_table(spark, copies[name], name), copies)))
    return Tables.of(spark, frames)


def source_snapshot_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every source table that changed; store under the run date which copies make up the snapshot, with row counts."""
    copies = run_snapshot(spark, source_dir)
    folders = spark.createDataFrame(list(copies.items()), "table_name string, folder string")
    table, day = f"{output_root(spark, source_dir)}/snapshots_by_day", f"run_date={run_settings(spark).today.isoformat()}"
    run = new_run(table, day)
    snapshot_summary(_copied(spark, copies)).join(folders, "table_name").write.parquet(run)
    return spark.read.parquet(run).select("table_name", "row_count", "null_keys")


def with_chosen_baseline(spark: SparkSession, source_dir: str, tables: Tables) -> Tables:
    """``tables``, with the last refreshed opening-hours baseline if ``spark.prognos.refreshedBaseline`` is true.

    Without the setting, or before the first refresh, the source's own baseline stays.
    """
    if spark.conf.get("spark.prognos.refreshedBaseline", "false").lower() == "true":
        runs = finished_runs(spark, baseline_table(spark, source_dir), "accepted")
        if runs:
            refreshed = spark.read.schema(OPENING_HOURS).parquet(runs[0])
            return tables.replaced({"opening_hours_baseline": refreshed})
    return tables


def run_tables(spark: SparkSession, source_dir: str, copies: dict[str, str] | None = None) -> Tables:
    """The tables of the run's snapshot, with the baseline that the settings choose."""
    return with_chosen_baseline(spark, source_dir, _copied(spark, copies or run_snapshot(spark, source_dir)))


def digest_table(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark, source_dir)}/daily_digest"


def digest_key(spark: SparkSession, source_dir: str, copies: dict[str, str] | None = None) -> str:
    """What a stored digest depends on besides its day: the snapshot, the settings and the chosen baseline."""
    s, copies = run_settings(spark), copies or run_snapshot(spark, source_dir)
    refreshed = spark.conf.get("spark.prognos.refreshedBaseline", "false").lower() == "true"
    runs = finished_runs(spark, baseline_table(spark, source_dir), "accepted")[:1] if refreshed else []
    parts = [*copies.values(), s.as_of.time().isoformat(), *sorted(s.exclude), *runs]
    return fs.source_tag("\n".join(parts)).replace("src-", "made-from-")


def daily_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the run's digest from its snapshot, store it as a run of its own and return what was stored."""
    return _digest_of(spark, source_dir, run_snapshot(spark, source_dir))


def _digest_of(spark: SparkSession, source_dir: str, copies: dict[str, str]) -> DataFrame:
    s, key = run_settings(spark), digest_key(spark, source_dir, copies)
    tables = run_tables(spark, source_dir, copies)
    sites = SiteList(tables["monitored_restaurants"])
    reports = _stored_reports(spark, source_dir, D.compute_reports(tables, s, sites))
    digest = D.assembled(reports, sites, s.today)
    return read_run(spark, write_run(digest, digest_table(spark, source_dir), key), D.DIGEST_SCHEMA)


def _stored_reports(spark: SparkSession, source_dir: str, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The reports written to their own run_date-partitioned tables, all at once, and read back.

    Numbering rows and checking for empty reports then read a few stored rows instead of the sources again.
    """
    day = f"run_date={run_settings(spark).today.isoformat()}"

    def store(name: str) -> DataFrame:
        path = new_run(f"{output_root(spark, source_dir)}/reports/{name}", day)
        reports[name].write.parquet(path)
        return spark.read.schema(reports[name].schema).parquet(path)

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        return dict(zip(reports, pool.map(store, reports)))


def digest_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the digest for every run day from the first of the run's month to the run day."""
    s = run_settings(spark)
    return backfill_digest(spark, source_dir, F_.run_days(s.today.replace(day=1), s.today))


def backfill_digest(spark: SparkSession, source_dir: str, days: list[dt.date],
                    chunk_days: int | None = None) -> DataFrame:
    """Compute and store the digest of each run day in ``days``; return their rows.

    Days are computed ``chunk_days`` at a time (``spark.prognos.backfillChunkDays``,
    default 31) as one plan over a run-day column, and each chunk is one run.
    A day is skipped only if a committed run made from the same source files
    and settings holds it, so a restarted backfill redoes at most the chunk
    that was running.
    """
    s = run_settings(spark)
    table, key = digest_table(spark, source_dir), digest_key(spark, source_dir)
    held: dict[dt.date, str] = {}
    for run in finished_runs(spark, table, key):
        for day in days_of(spark, run):
            held.setdefault(day, run)
    todo = [day for day in days if day not in held]
    size = max(1, chunk_days or int(spark.conf.get("spark.prognos.backfillChunkDays", "31")))
    tables = run_tables(spark, source_dir) if todo else None
    for start in range(0, len(todo), size):
        chunk = todo[start:start + size]
        held |= dict.fromkeys(chunk, write_run(H.digest_over_days(tables, s, chunk), table, key))
    by_run: dict[str, list[dt.date]] = {}
    for day in days:
        by_run.setdefault(held[day], []).append(day)
    parts = [read_run(spark, run, D.DIGEST_SCHEMA, own) for run, own in by_run.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def point_in_time_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the run's digest using only rows issued, entered or loaded by its as_of."""
    s = run_settings(spark)
    return D.daily_digest(D.as_of_view(load_tables(spark, source_dir).preload(), s.as_of), s)


REPORT_TABLES_SCHEMA = "report string, run_date date, rows bigint"


def report_tables_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each of the seven reports to its own run_date-partitioned table.

    The reports read the run's snapshot. A rerun adds a newer run to its own
    run_date partition, and an empty report leaves an empty one. Returns the number of rows stored per report, counted from the
    written partitions.
    """
    s = run_settings(spark)
    reports = _stored_reports(spark, source_dir, D.compute_reports(run_tables(spark, source_dir), s))
    counts = [df.agg(F.lit(name).alias("report"), P.date_lit(s.today).alias("run_date"), F.count(F.lit(1)).alias("rows"))
              for name, df in reports.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def baseline_table(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark, source_dir)}/opening_hours_baseline"


def opening_hours_baseline_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept the reported opening-hours changes: the opening hours that the digest read become the new baseline.

    Runs only after the day's digest is stored (computing it first if needed).
    The new baseline is written as a new version folder that counts only once
    Spark committed it, so readers see the old baseline or the new one, never
    a mixture. Returns the rows of the new baseline.
    """
    s, copies = run_settings(spark), run_snapshot(spark, source_dir)
    stored = finished_runs(spark, digest_table(spark, source_dir), digest_key(spark, source_dir, copies))
    if not any(s.today in days_of(spark, run) for run in stored):
        _digest_of(spark, source_dir, copies)
    target = new_run(baseline_table(spark, source_dir), "accepted")
    load_table(spark, copies["opening_hours"], "opening_hours").write.parquet(target)
    return spark.read.schema(OPENING_HOURS).parquet(target)


def monitoring_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The digests of the day before the run day and of the run day, with the first one's opening-hours changes accepted.

    Each run reads its own snapshot. Once its digest is stored, the opening
    hours of that snapshot are the baseline of the next run.
    """
    s, root = run_settings(spark), f"{output_root(spark, source_dir)}/monitoring_cycle"
    accepted, digests = {}, []
    for run in (s.at(s.as_of - dt.timedelta(days=1)), s):
        day = f"run_date={run.today.isoformat()}"
        snapshot = new_run(f"{root}/snapshots", day)
        stage_snapshot(spark, source_dir, snapshot)
        tables = Tables(spark, snapshot, frames=accepted).preload()
        digests.append(write_run(D.daily_digest(tables, run), f"{root}/digests", day))
        baseline = new_run(f"{root}/opening_hours_baseline", day)
        tables["opening_hours"].write.parquet(baseline)
        accepted = {"opening_hours_baseline": spark.read.schema(OPENING_HOURS).parquet(baseline)}
    return functools.reduce(DataFrame.unionByName, [read_run(spark, run, D.DIGEST_SCHEMA) for run in digests])


class RowsLost(RuntimeError):
    """The parts that a job wrote don't add up to its input."""


def _check_rows(written: int, source: int, table: str) -> None:
    if written != source:
        raise RowsLost(f"{table}: {source} rows read, {written} accounted for")


def clean_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean daily sales table, and beside it the rows without a site; returns the former."""
    t = load_tables(spark, source_dir)
    placed = U.with_site(t["sales_data"], t["restaurants"])
    run = new_run(f"{output_root(spark, source_dir)}/clean_sales", "loads")
    placed.where("site is null").drop("site").write.parquet(f"{run}/without_site")
    U.clean_daily_sales(placed).write.parquet(f"{run}/daily")
    clean = spark.read.parquet(f"{run}/daily")
    used = clean.agg(F.sum(F.col("batches") + F.col("repeats"))).first()[0] or 0
    _check_rows(used + spark.read.parquet(f"{run}/without_site").count(), t["sales_data"].count(), "sales_data")
    return clean


def forecast_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the forecasts into those that reports still need, which are returned, and an archive.

    Both parts are written by one run that counts only as a whole, so a stop
    half-way neither loses nor repeats a row. The source table stays as it is.
    """
    forecasts = load_tables(spark, source_dir)["predictions"]
    run = new_run(f"{output_root(spark, source_dir)}/forecast_archive", "splits")
    U.with_archive_flag(forecasts, run_settings(spark).today).write.partitionBy("part").parquet(run)
    parts = spark.read.schema(f"{PREDICTIONS.toDDL()}, part string").parquet(run)
    _check_rows(parts.count(), forecasts.count(), "predictions")
    return parts.where("part = 'kept'").drop("part")


# Forecasts and errors that a run stores together with a test of them.

class Unreconciled(RuntimeError):
    """Reconciled feeds of a site and day still have different totals."""


def reconciled_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the forecasts of all feeds, adjusted to one total per site and day; fails if some total still differs."""
    t = load_tables(spark, source_dir)
    run = new_run(f"{output_root(spark, source_dir)}/reconciled_forecasts", "runs")
    RC.reconciled_forecasts(t["predictions"], _breakdowns(t)).write.parquet(run)
    stored = spark.read.parquet(run)
    wrong = RC.unequal_totals(stored).first()
    if wrong:
        raise Unreconciled(f"{wrong.restaurant}, {wrong.date}: totals from {wrong.least} to {wrong.most}")
    return stored


def error_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return EH.error_level_shifts(t["sales_data"], t["predictions"])


def forecast_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a range for every forecast from a week before the run day on, and beside it how often the ranges held."""
    t, s = load_tables(spark, source_dir), run_settings(spark)
    run = new_run(f"{output_root(spark, source_dir)}/forecast_ranges", "runs")
    EH.sales_ratios(t["sales_data"], t["predictions"]).write.parquet(f"{run}/ratios")
    ranges = EH.forecast_ranges(spark.read.parquet(f"{run}/ratios"), s.today - dt.timedelta(days=8))
    ranges.write.parquet(f"{run}/ranges")
    stored = spark.read.parquet(f"{run}/ranges")
    EH.range_coverage(stored).write.parquet(f"{run}/coverage")
    return stored


def error_quantiles_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error quantiles of the periods that end the day before the run, from stored summaries of each day.

    First the summaries are brought up to date: days that are new, or that got rows since, are summarised in a run of their
    own; the others stay as they are and their facts are not read again.
    """
    t, last_day = load_tables(spark, source_dir), run_settings(spark).today - dt.timedelta(days=1)
    table, newest = f"{output_root(spark, source_dir)}/error_summaries", {}
    for run in finished_runs(spark, table, "days"):
        for day in days_of(spark, run):
            newest.setdefault(day, run)

    def stored() -> DataFrame:
        by_run = {run: [day for day, own in newest.items() if own == run] for run in set(newest.values())}
        parts = [read_run(spark, run, EH.SUMMARY_SCHEMA, days) for run, days in by_run.items()]
        return functools.reduce(DataFrame.unionByName, parts, spark.createDataFrame([], EH.SUMMARY_SCHEMA))

    facts = EH.facts_per_day(t["sales_data"], t["predictions"]).where(F.col("run_date") <= P.date_lit(last_day))
    todo = facts.join(stored().select("run_date", "facts"), ["run_date", "facts"], "left_anti").collect()
    if todo:
        days = [row.run_date for row in todo]
        own = {"sales_data": "gastronomic_day", "predictions": "date"}
        sales, forecasts = (t[name].where(F.col(day).isin(days)) for name, day in own.items())
        summaries = EH.error_summaries(sales, forecasts, t["restaurants"], spark.createDataFrame(todo, "run_date date, facts bigint"))
        newest |= dict.fromkeys(days, write_run(summaries.repartition("run_date"), table, "days"))
    return EH.quantiles_of_periods(stored(), last_day)


class TableOutOfStep(RuntimeError):
    """A table kept night by night differs from one built at once."""


def nightly_error_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the table of daily errors up to the run day, one night after the other, and return it.

    A new table starts on the first of the run's month. Nights that are stored aren't repeated, and one that stopped
    half-way doesn't count. Fails if the table then differs from one built at once, as it does if the source got rows
    that claim to be older than the last run.
    """
    t, s = load_tables(spark, source_dir), run_settings(spark)
    sales, forecasts, run_time = t["sales_data"], t["predictions"], s.as_of.time()
    root = f"{output_root(spark, source_dir)}/nightly_errors/at-{run_time:%H%M%S%f}"
    table = VersionedTable(spark, f"{root}/table", NE.TABLE_SCHEMA, NE.KEYS, part_by="day")
    last = max((dt.date.fromordinal(night) for night in table.batches()), default=None)
    nights = F_.run_days(last + dt.timedelta(days=1) if last else s.today.replace(day=1), s.today)
    if nights:
        run = new_run(root, "news")
        NE.nightly_news(sales, forecasts, nights, run_time, last and dt.datetime.combine(last, run_time)).repartition(
            "run_date").write.partitionBy("run_date").parquet(run)
        news = spark.read.schema(NE.NEWS_SCHEMA).parquet(run)
        for night in nights:
            own = news.where(F.col("run_date") == P.date_lit(night)).drop("run_date")
            table.merge(own, night.toordinal(), functools.partial(NE.with_news, night=night))
        wrong = NE.wrong_rows(table.read(), sales, forecasts, s.as_of).first()
        if wrong:
            raise TableOutOfStep(f"{wrong.restaurant}, {wrong.day}: stored figures differ from those of all known rows")
    return NE.error_table(table.read(before=s.today.toordinal() + 1))


class PlanDoesNotAddUp(RuntimeError):
    """The planned hours of a day differ from its amount."""


def hourly_sales_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the plan by date, and beside it the days that get none, with the reason; fails if some day doesn't add up."""
    t = load_tables(spark, source_dir)
    run = new_run(f"{output_root(spark, source_dir)}/hourly_sales_plan", "runs")
    hours = _store_in(spark, run)(SP.hours_to_plan(t["user_predictions"], t["predictions"], t["predictions_by_hour"],
                                                   O.opening_hours_timeline(t["opening_hours"]), t["restaurants"]), "hours")
    plan = SP.hourly_sales_plan(hours)
    plan.repartition("date").write.partitionBy("date").parquet(f"{run}/plan")
    SP.unplanned_days(hours).write.parquet(f"{run}/set_aside")
    stored = spark.read.schema(plan.schema).parquet(f"{run}/plan").select(*plan.columns)
    wrong = SP.wrong_totals(stored, hours).first()
    if wrong:
        raise PlanDoesNotAddUp(f"site {wrong.restaurant_id}, {wrong.date}: {wrong.planned} planned of {wrong.day_amount}")
    return stored


def challenger_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store forecasts for the week before the run and the two after, and beside them how the past week's ones compare."""
    t, today = load_tables(spark, source_dir), run_settings(spark).today
    run = new_run(f"{output_root(spark, source_dir)}/challenger_forecast", "runs")
    phases = {name: tuple(today + dt.timedelta(days=n) for n in days) for name, days in {"test": (-7, -1), "future": (0, 13)}.items()}
    stored = _store_in(spark, run)(SP.challenger_forecast(t["sales_data"], t["predictions"], phases), "forecasts")
    SP.forecast_contest(stored.where("phase = 'test'"), t["sales_data"]).write.parquet(f"{run}/contest")
    return stored


def _store_in(spark: SparkSession, run: str) -> Callable[[DataFrame, str], DataFrame]:
    """Writes tables of one run under their names and reads them back."""
    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")
    return store


def error_hot_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    t, sold = load_tables(spark, source_dir), load_table(spark, source_dir, "product_sales", PRODUCT_SALES)
    store = _store_in(spark, new_run(f"{output_root(spark, source_dir)}/error_hot_spots", "runs"))
    return HS.error_hot_spots(store(HS.error_cells(t["product_mix_predictions"], sold, t["restaurants"]), "cells"), store)


def site_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions for the names in every table that has any."""
    t, sold = load_tables(spark, source_dir), load_table(spark, source_dir, "product_sales", PRODUCT_SALES)
    store = _store_in(spark, new_run(f"{output_root(spark, source_dir)}/site_name_suggestions", "runs"))
    named = [t[name] for name in (*FACT_TABLES, "monitored_restaurants")] + [sold]
    return N.site_name_suggestions(store(N.unknown_names(named, t["restaurants"]), "unknown"), t["restaurants"], store)


def sales_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return DR.sales_drivers(load_tables(spark, source_dir)["sales_data"])


# Streams, driven until the data available at start is processed.

def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/streams/{name}"


def _sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def feed_freshness_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last issue date of every feed per site, maintained by a stateful stream."""
    root = _stream_root(spark, source_dir, "feed_freshness")
    feeds = {feed: read_stream(spark, source_dir, table) for feed, table in FEEDS}
    table = VersionedTable(spark, f"{root}/table", SJ.FRESHNESS_SCHEMA, ["restaurant"])
    SJ.run_available(SJ.feed_freshness_stream(feeds, run_settings(spark).exclude, table, f"{root}/checkpoint"))
    return table.read()


ALERT_SCHEMA = ("id bigint, restaurant string, date date, created_at timestamp_ntz, "
                "total_gross decimal(18,2), percentage_difference decimal(18,2)")
OVERRIDE_ALERT_SCHEMA = ("id bigint, date date, restaurant string, user_prediction decimal(18,2), "
                         "comment string, created_at timestamp_ntz")


def unusual_forecasts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for arriving forecast versions of monitored sites with a change beyond ±50 %."""
    root = _stream_root(spark, source_dir, "unusual_forecasts")
    sites = SiteList(load_tables(spark, source_dir)["monitored_restaurants"])
    SJ.run_available(SJ.forecast_alert_stream(read_stream(spark, source_dir, "predictions"), sites,
                                              f"{root}/alerts", f"{root}/checkpoint"))
    return _sink(spark, f"{root}/alerts", ALERT_SCHEMA)


def override_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every manual override of a monitored site, forwarded once as it is entered."""
    root = _stream_root(spark, source_dir, "override_alerts")
    sites = SiteList(load_tables(spark, source_dir)["monitored_restaurants"])
    SJ.run_available(SJ.override_alert_stream(read_stream(spark, source_dir, "user_predictions"), sites,
                                              f"{root}/alerts", f"{root}/checkpoint"))
    return _sink(spark, f"{root}/alerts", OVERRIDE_ALERT_SCHEMA)


def daily_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-site daily sales totals maintained while POS batches arrive."""
    root = _stream_root(spark, source_dir, "daily_sales")
    table = VersionedTable(spark, f"{root}/table", SJ.DAILY_SALES_SCHEMA, ["restaurant", "gastronomic_day"],
                           part_by="gastronomic_day")
    SJ.run_available(SJ.daily_sales_stream(read_stream(spark, source_dir, "sales_data"), table, f"{root}/checkpoint"))
    return table.read()


def latest_forecast_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of current forecasts, merged batch by batch from arriving versions."""
    root = _stream_root(spark, source_dir, "current_forecasts")
    table = VersionedTable(spark, f"{root}/table", SJ.CURRENT_FORECAST_SCHEMA, ["restaurant", "date"],
                           part_by="date")
    SJ.run_available(SJ.latest_forecast_upsert(read_stream(spark, source_dir, "predictions"), table,
                                               f"{root}/checkpoint"))
    return table.read()


def silent_feed_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silences of every feed and site, as they stood when the feeds were last read."""
    root = _stream_root(spark, source_dir, "silent_feeds")
    feeds = {feed: read_stream(spark, source_dir, table) for feed, table in FEEDS}
    table = VersionedTable(spark, f"{root}/table", SILENCE_SCHEMA, ["feed", "restaurant"])
    SJ.run_available(watch_feeds(feeds, table, f"{root}/checkpoint", until=feeds_end(spark)))
    return table.read().where("quiet_since is not null")


# Data-quality checks.

def double_override_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.double_override_submissions(load_tables(spark, source_dir)["user_predictions"])


def late_forecast_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.late_forecast_runs(load_tables(spark, source_dir)["predictions"], run_settings(spark).as_of.time())


def tied_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.tied_latest_versions(load_tables(spark, source_dir)["predictions"])


def opening_hours_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir)
    return Q.opening_hours_overlaps(t["opening_hours"], t["restaurants"])
