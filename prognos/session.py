"""SparkSession construction and the shared folders a run writes to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job in this library is written against. AQE re-plans joins
# from measured sizes, coalesces small shuffle partitions and splits skewed
# ones; the session zone is fixed because all timestamps are zone-less wall
# clock values of one business zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "prognos",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for the monitoring jobs.

    ``master`` is left to spark-submit when None. Extra ``conf`` entries win
    over the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which the jobs keep their output tables.

    ``spark.prognos.warehouse`` wins; otherwise Spark's own
    ``spark.sql.warehouse.dir`` is used, which a cluster points at shared
    storage. Where nobody chose it, Spark's default folder lies on each
    machine's own disk; executors outside the driver then use
    ``spark.checkpoint.dir``, which they share, and a cluster without that
    setting is refused. The file system stays part of the path, since a
    cluster's default one may be another.
    """
    root = spark.conf.get("spark.prognos.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        own, master = os.path.join(os.getcwd(), "spark-warehouse"), spark.sparkContext.master
        if strip_file_scheme(root).rstrip("/") == own and master != "local" and not master.startswith("local["):
            shared = spark.conf.get("spark.checkpoint.dir", None)
            if not shared and not master.startswith("local"):
                raise ValueError("set spark.prognos.warehouse to a folder that all machines of the cluster share")
            root = shared or root
    return root.rstrip("/") + "/prognos"


def strip_file_scheme(path: str) -> str:
    """Turn ``file:/x`` into ``/x``; other URIs are returned unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
