"""Sinks: tables made of runs.

Every writing run has a folder of its own, ``<table>/<key>/run-<time>-<id>``,
and counts only once Spark has committed it (``_SUCCESS``). Nothing is replaced
in place: a stopped run leaves the previous one readable, runs side by side
don't touch each other's files, and a returned DataFrame keeps reading the run
it came from. ``key`` names what the rows were made from, so a later run can
tell whether stored rows still hold.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos import __version__
from prognos.session import warehouse_dir
from prognos.sources import fs


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Where the jobs over ``source_dir`` keep their tables, under the warehouse.

    The folder carries the library version: restartable jobs skip what is
    already stored, which must never be output of an older version's logic.
    """
    return f"{warehouse_dir(spark)}/v{__version__}/{fs.source_tag(source_dir)}"


def new_run(table: str, key: str) -> str:
    """A folder for one run; later runs sort after earlier ones."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{table}/{key}/run-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def finished_runs(spark: SparkSession, table: str, key: str) -> list[str]:
    """The committed runs of ``table`` under ``key``, newest first."""
    names = sorted(fs.child_names(spark, f"{table}/{key}"), reverse=True)
    return [path for name in names if fs.is_complete(spark, path := f"{table}/{key}/{name}")]


def write_run(df: DataFrame, table: str, key: str) -> str:
    """Store ``df`` as a new run, partitioned by run_date, and return its folder."""
    path = new_run(table, key)
    df.write.partitionBy("run_date").parquet(path)
    return path


def days_of(spark: SparkSession, run: str) -> set[dt.date]:
    """The run dates that a run holds rows of."""
    prefix = "run_date="
    return {dt.date.fromisoformat(name[len(prefix):]) for name in fs.child_names(spark, run) if name.startswith(prefix)}


def read_run(spark: SparkSession, run: str, schema: T.StructType, days: list[dt.date] | None = None) -> DataFrame:
    """The rows of one run, of some ``days`` or all, columns in ``schema`` order."""
    rows = spark.read.schema(schema).parquet(run).select(*schema.names)
    return rows if days is None else rows.where(F.col("run_date").isin(days))
