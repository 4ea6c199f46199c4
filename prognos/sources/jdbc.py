"""Parallel extraction of an operational table over JDBC into a file table.

The table is read in ``partitions`` id ranges at once: Spark's JDBC source
splits ``[lower, upper]`` into strides and adds ``id < first bound OR id IS
NULL`` to the first range and ``id >= last bound`` to the last, so every row is
read exactly once. The landed files are then counted against the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prognos.sources.tables import check_schema


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest ``column`` value, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def extract_table(spark: SparkSession, url: str, table: str, target: str, schema: T.StructType,
                  column: str = "id", partitions: int = 64, properties: dict[str, str] | None = None) -> DataFrame:
    """Copy ``table`` into parquet at ``target`` in parallel id ranges; returns the landed table.

    Raises if the declared schema does not match or the landed row count
    differs from the source's.
    """
    props = dict(properties or {})
    # Zone-less database timestamps stay zone-less.
    props.setdefault("preferTimestampNTZ", "true")
    lo, hi = id_bounds(spark, url, table, column, props)
    source = spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                             numPartitions=max(1, partitions), properties=props)
    check_schema(table, source.schema, schema)
    source.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(target)
    landed = spark.read.schema(schema).parquet(target)
    count_query = f"(SELECT COUNT(*) AS n FROM {table}) c"
    expected = spark.read.jdbc(url, count_query, properties=props).first()["n"]
    if landed.count() != expected:
        raise RuntimeError(f"{table}: landed {landed.count()} rows, source has {expected}")
    return landed
