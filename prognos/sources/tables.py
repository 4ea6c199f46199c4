"""Loading source tables with a declared schema.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). The
file schema is compared with the declaration before any report touches the
data: a missing column or a changed type fails the load of that table instead
of surfacing later as NULLs or a cast error inside a report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prognos.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table does not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table, check it against its schema and keep the declared columns.

    Only the parquet footers are read here; the scan itself stays lazy, so
    Catalyst still prunes columns and pushes filters into it.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class Tables(Mapping[str, DataFrame]):
    """The source tables of one run, loaded lazily on first use."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._names = tuple(names) if names is not None else tuple(SOURCE_SCHEMAS)
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._names:
                raise KeyError(name)
            self._frames[name] = load_table(self.spark, self.root, name)
        return self._frames[name]

    def preload(self, names: Iterable[str] | None = None, threads: int = 8) -> "Tables":
        """Load and check several tables at once, for jobs that read most of them.

        Each load lists the table's files and reads a footer on the driver;
        overlapping them saves that time once per table. A table failing its
        schema check still raises here.
        """
        todo = [n for n in (names if names is not None else self._names) if n not in self._frames]
        if todo:
            with ThreadPoolExecutor(max_workers=max(1, min(threads, len(todo)))) as pool:
                loaded = list(pool.map(lambda n: load_table(self.spark, self.root, n), todo))
            self._frames.update(zip(todo, loaded))
        return self

    def replaced(self, frames: Mapping[str, DataFrame]) -> "Tables":
        """The same tables, with some of them taken from ``frames``."""
        return Tables(self.spark, self.root, self._names, {**self._frames, **frames})

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        """Wrap DataFrames that are already built, for example in tests."""
        return cls(spark, "", names=list(frames), frames=frames)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All source tables under ``root``; each is checked when first used."""
    return Tables(spark, root)
