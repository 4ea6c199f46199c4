"""Reading a source table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prognos.schemas import SOURCE_SCHEMAS
from prognos.sources.fs import exists, is_dir


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema.

    A table kept as a folder (``<root>/<name>.parquet/``) is streamed as that
    folder, so every file landing in it later is picked up. A table kept as a
    single file is streamed from ``root`` with a file-name filter.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}.parquet"
    if exists(spark, folder) and is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
