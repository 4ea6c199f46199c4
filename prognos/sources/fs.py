"""Small file-system checks through Spark's Hadoop configuration.

They work on every file system Spark can write to (local, HDFS, object
stores), which is what lets restartable jobs see what a previous attempt
already finished.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job that committed (it holds ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Declare a folder complete, once all that belongs to it has been written."""
    p, fs = _path(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(p, True).close()


def source_tag(source_dir: str) -> str:
    """A short stable name for a source folder, used to keep outputs of different sources apart."""
    return "src-" + hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def contents_tag(spark: SparkSession, paths: list[str]) -> str:
    """A short name for what the files under ``paths`` hold now: their names, sizes and times of change."""
    found = []
    for path in paths:
        p, fs = _path(spark, path)
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:12]
