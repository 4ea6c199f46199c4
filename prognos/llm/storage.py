"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from prognos.session import warehouse_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; without that setting, one beside the session's tables.

    Raises ValueError on a cluster whose tables would lie on each machine's own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return (folder or f"{warehouse_dir(spark)}/_intermediate").rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """`frame` written once and read back, which ends its lineage.

    A lost executor then costs a re-read instead of a recomputation. The files stay until the shared folder is
    cleared, because a returned DataFrame may be read at any later time.
    """
    spark = frame.sparkSession
    path = new_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, stem: str) -> str:
    """`stem`, lengthened until no column of `frame` has that name in any spelling."""
    taken = {name.lower() for name in frame.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
