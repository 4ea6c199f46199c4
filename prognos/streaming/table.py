"""A keyed result table updated in place by micro-batches.

Without a table format that supports MERGE, the table is kept as a series of
committed batch folders ``<path>/b=<batch id>``. The table is split into parts
by a date column that is part of the key (or kept as one part): each
micro-batch reads only the parts its rows touch, as of the newest batch older
than itself, replaces the rows of the keys it carries and writes those parts
under its own batch folder. A reader takes every part from the newest batch
that Spark committed (the folder holds ``_SUCCESS``) and wrote that part.

So a batch rewrites the days it touches, not the whole table, and writing a
batch is idempotent: when a restarted query replays its last batch, the same
parts are simply written again. A batch that failed half-way left no
``_SUCCESS`` and is ignored. Every part is always at the state of some
committed batch, and keys never span parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = "b="
_PART = "_part"
_WHOLE = "all"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 part_by: str | None = None):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, tuple(keys)
        if part_by is not None:
            if part_by not in self.keys or not isinstance(schema[part_by].dataType, T.DateType):
                raise ValueError(f"part_by must be a DATE column among the keys, got {part_by!r}")
        self.part_by = part_by

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH}{batch_id:012d}"

    def _part(self) -> Column:
        return F.col(self.part_by).cast("string") if self.part_by else F.lit(_WHOLE)

    def _glob(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
        return [str(s.getPath().toString()) for s in found] if found is not None else []

    def batches(self) -> list[int]:
        """Ids of the committed batches, ascending."""
        done = [p.rstrip("/").split("/")[-2] for p in self._glob(f"{_BATCH}*/_SUCCESS")]
        return sorted(int(n[len(_BATCH):]) for n in done)

    def _parts(self, before: int | None) -> dict[str, str]:
        """Folder of each part in the newest committed batch (older than ``before``) that wrote it."""
        committed = {b for b in self.batches() if before is None or b < before}
        newest: dict[str, tuple[int, str]] = {}
        for path in self._glob(f"{_BATCH}*/{_PART}=*"):
            batch_name, part_name = path.rstrip("/").split("/")[-2:]
            batch = int(batch_name[len(_BATCH):])
            part = part_name[len(_PART) + 1:]
            if batch in committed and (part not in newest or newest[part][0] < batch):
                newest[part] = (batch, path)
        return {part: path for part, (_, path) in newest.items()}

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the newest committed batch (older than ``before`` when given)."""
        return self._read_paths(sorted(self._parts(before).values()))

    def merge(self, updates: DataFrame, batch_id: int,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Write batch ``batch_id``: the parts ``updates`` touches, with ``updates`` merged in.

        By default the rows of ``updates`` replace the stored rows of their keys
        (NULL keys match NULL keys); ``combine(current, updates)`` can decide
        per key instead. The touched part names (one per distinct day in the
        batch) are read on the driver to choose which stored parts to read.
        """
        updates = updates.persist()
        touched = [r[0] for r in updates.select(self._part().alias(_PART)).distinct().collect()]
        names = {_NULL_PART if t is None else t for t in touched}
        stored = self._parts(batch_id)
        current = self._read_paths(sorted(stored[n] for n in names if n in stored))
        if combine is not None:
            merged = combine(current, updates)
        else:
            touched_keys = updates.select(*[updates[k].alias(f"_k_{k}") for k in self.keys]).distinct()
            cond = [current[k].eqNullSafe(touched_keys[f"_k_{k}"]) for k in self.keys]
            merged = current.join(touched_keys, cond, "left_anti").unionByName(updates.select(*current.columns))
        # A part holds at most one row per key of its day, so one task writes
        # each part: one file per touched day rather than one per task and day.
        # The explicit task count keeps adaptive execution from folding all
        # days into one task that would write them one after another.
        tasks = max(1, min(len(names), int(self.spark.conf.get("spark.sql.shuffle.partitions"))))
        rows = merged.select(*[f.name for f in self.schema.fields], self._part().alias(_PART))
        (rows.repartition(tasks, _PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "static")  # the batch folder is replaced whole
         .partitionBy(_PART).parquet(self._batch_path(batch_id)))
        updates.unpersist()
