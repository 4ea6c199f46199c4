"""Snapshots of the source tables.

A run copies its source tables, checked against their declared schemas, and
its reports read only the copies, so all of them see the same data even while
the operational database keeps changing. ``snapshot`` shares copies between
runs and copies only tables that changed; ``stage_snapshot`` fills one folder
with a copy of every table.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.schemas import SOURCE_SCHEMAS
from prognos.sinks import finished_runs, new_run
from prognos.sources.fs import contents_tag, is_complete, mark_complete
from prognos.sources.tables import load_table, table_path


def stage_snapshot(spark: SparkSession, source_dir: str, snapshot_root: str,
                   names=tuple(SOURCE_SCHEMAS)) -> list[str]:
    """Copy every unfinished table; returns the names copied in this call."""
    copied = []
    for name in names:
        target = table_path(snapshot_root, name)
        if is_complete(spark, target):
            continue
        load_table(spark, source_dir, name).write.mode("overwrite").parquet(target)
        copied.append(name)
    return copied


class SourceKeepsChanging(RuntimeError):
    """A source table changed during every attempt to copy it."""


def table_copy(spark: SparkSession, source_dir: str, name: str, copies: str, attempts: int = 3) -> str:
    """The folder that holds ``<name>.parquet``, a finished copy of the table's present files; made if there is none.

    A copy counts once the files are found unchanged after copying, so it never mixes two states of the table. A table that
    stays the same is therefore copied once, and a stopped run leaves the copies it finished to the next one.
    """
    table, source = f"{copies}/{name}", [table_path(source_dir, name)]
    for _ in range(attempts):
        state = contents_tag(spark, source)
        done = finished_runs(spark, table, state)
        if done:
            return done[0]
        copy = new_run(table, state)
        load_table(spark, source_dir, name).write.parquet(table_path(copy, name))
        if contents_tag(spark, source) == state:
            mark_complete(spark, copy)
            return copy
    raise SourceKeepsChanging(f"{name} changed during {attempts} attempts to copy it")


def snapshot(spark: SparkSession, source_dir: str, copies: str, names=tuple(SOURCE_SCHEMAS)) -> dict[str, str]:
    """The folder of each table's copy; missing ones are made several at once."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(lambda name: table_copy(spark, source_dir, name, copies), names)))


def snapshot_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count and rows with a NULL first column, per table."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                            F.count(F.when(F.col(df.columns[0]).isNull(), F.lit(1))).alias("null_keys")))
    return functools.reduce(DataFrame.unionByName, parts)
