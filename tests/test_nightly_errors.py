"""The table of daily errors over several nights, with late rows, a stop half-way and rows that claim to be old."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from prognos import jobs
from prognos.plans import nightly_errors as NE
from prognos.streaming.table import VersionedTable
from tests.frames import d, dec, frame, ts


def sold(day, net, loaded, site="A"):
    return {"restaurant": site, "gastronomic_day": d(day), "hour": 12, "total_net": dec(net), "loaded_at": loaded and ts(loaded)}


def issued(i, day, amount, at, site="A"):
    return {"id": i, "restaurant": site, "date": d(day), "total_gross": dec(amount), "created_at": at and ts(at)}


@pytest.fixture
def run(spark, tmp_path):
    """Adds rows to the source tables, then runs the job for a day of March 2024."""
    def run(day, sales=(), forecasts=()):
        for name, rows in (("sales_data", sales), ("predictions", forecasts)):
            frame(spark, name, list(rows)).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        spark.conf.set("spark.prognos.asOf", f"2024-03-{day:02}T04:15:00")
        table = jobs.nightly_error_table(spark, str(tmp_path))
        return sorted((r.restaurant, r.day.day, r.sales and float(r.sales), r.forecast and float(r.forecast), r.abs_pct_error,
                       r.first_run.day, r.last_change.day, r.changes) for r in table.collect())
    yield run
    spark.conf.unset("spark.prognos.asOf")


def test_each_night_changes_only_what_it_brings(run):
    first = run(2, [sold("2024-02-28", 80, "2024-02-29 03:00"), sold("2024-03-01", 10, "2024-03-02 04:15"), sold("2024-03-01", 1, None),
                    sold("2024-03-01", 5, "2024-03-01 05:00", site=None)],
                [issued(1, "2024-02-28", 100, "2024-02-27 03:00"), issued(2, "2024-03-01", 0, "2024-03-01 04:15:01"),
                 issued(3, "2024-03-01", 9, None)])
    assert first == [("A", 1, 10.0, 0.0, None, 2, 2, 1), ("A", 28, 80.0, 100.0, 20.0, 1, 1, 1)]
    # Late sales; a new version of the same amount, which changes nothing; and two versions of one moment.
    later = run(4, [sold("2024-02-28", 10, "2024-03-03 04:00"), sold("2024-02-28", 10, "2024-03-04 04:00")],
                [issued(4, "2024-03-01", 0, "2024-03-03 03:00"), issued(5, "2024-03-09", 7, "2024-03-04 03:00"),
                 issued(6, "2024-03-09", None, "2024-03-04 03:00")])
    assert later == [("A", 1, 10.0, 0.0, None, 2, 2, 1), ("A", 9, None, None, None, 4, 4, 1), ("A", 28, 100.0, 100.0, 0.0, 1, 4, 3)]
    assert run(4) == later
    assert run(2) == first


def test_a_night_that_stops_half_way_leaves_the_table_of_the_night_before(run, monkeypatch):
    before = run(2, [sold("2024-03-01", 10, "2024-03-02 04:00")])
    merge = VersionedTable.merge

    def stopped(table, updates, batch_id, combine):
        merge(table, updates, batch_id, combine)
        os.remove(f"{table._batch_path(batch_id).removeprefix('file:')}/_SUCCESS")
        raise KeyboardInterrupt

    monkeypatch.setattr(VersionedTable, "merge", stopped)
    late = [sold("2024-03-01", 5, "2024-03-03 04:00")]
    with pytest.raises(KeyboardInterrupt):
        run(3, late)
    monkeypatch.undo()
    assert run(2) == before
    assert run(3) == [("A", 1, 15.0, None, None, 2, 3, 2)]


def test_rows_that_claim_to_be_older_than_the_last_run_are_noticed(run):
    run(2, [sold("2024-03-01", 10, "2024-03-02 04:00")])
    with pytest.raises(jobs.TableOutOfStep, match="A, 2024-03-01"):
        run(3, [sold("2024-03-01", 5, "2024-03-02 03:00")])


def test_empty_tables_give_an_empty_table(run):
    assert run(1) == []


def test_a_row_belongs_to_the_first_run_after_it(spark):
    rows = frame(spark, "sales_data", [sold("2024-03-01", 1, at) for at in ("2024-03-02 04:15", "2024-03-02 04:15:00.000001")])
    nights = [r[0].day for r in rows.select(NE.first_night("loaded_at", dt.time(4, 15))).collect()]
    assert sorted(nights) == [2, 3]
