"""Packing texts into training sequences of a fixed length.

Best fit with conflicts: open sequences are kept in the order of their free space. A text goes to the tightest one that
holds it, unless that one already has a copy of it or enough texts of its source; then the search goes on to the next.
Where few sources or short texts leave sequences half empty, their texts are packed again with more of one source in each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.mixing import in_order
from prognos.llm.simhash import fingerprints, with_first_member
from prognos.llm.storage import stored

#: Texts that are packed together. Sequences are shared only among as many neighbouring rows.
TEXTS_AT_ONCE = 4096
#: The share of a sequence below which its texts are packed again, with more of one source allowed.
WELL_FILLED = 0.97


def best_fit(
    sizes: list[int], sources: list, clusters: list, capacity: int, most_per_source: int
) -> list[tuple[int, int]]:
    """(sequence, offset) of each text, the longest placed first; no size may exceed `capacity`.

    Each sequence has a bitmap of the clusters in it, and for each k up to `most_per_source` one of the sources that it
    has k texts of, as far as there are any. The last of these and the clusters are what a text can conflict with. None
    conflicts with nothing.
    """
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(c for c in clusters if c is not None))}
    free: list[tuple[int, int]] = []
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []
    out = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        own_source, own_cluster = source_bit.get(sources[i], 0), cluster_bit.get(clusters[i], 0)
        at = bisect_left(free, (sizes[i], -1))
        while at < len(free):
            number = free[at][1]
            levels = held_sources[number]
            most = levels[-1] if len(levels) == most_per_source else 0
            if not (held_clusters[number] & own_cluster or most & own_source):
                break
            at += 1
        if at < len(free):
            room, number = free.pop(at)
        else:
            room, number = capacity, len(held_clusters)
            held_clusters.append(0)
            held_sources.append([])
        held_clusters[number] |= own_cluster
        levels = held_sources[number]
        level = next((k for k, held in enumerate(levels) if not held & own_source), len(levels))
        if level == len(levels):
            levels.append(0)
        levels[level] |= own_source
        out[i] = (number, capacity - room)
        if room > sizes[i]:
            insort(free, (room - sizes[i], number))
    return out


def dense_fit(sizes: np.ndarray, sources: list, clusters: list, capacity: int, most_per_source: int) -> np.ndarray:
    """(sequence, offset) of each text by best_fit(), with a source limit that never costs space.

    Texts in sequences that aren't well filled are packed again under twice the limit, and so on until they are or no
    limit is left. Well-filled sequences keep the limit that they were packed under.
    """
    out, used, limit = np.zeros((len(sizes), 2), np.int64), 0, most_per_source
    rest = np.arange(len(sizes))
    while len(rest):
        own = sizes[rest]
        places = np.array(
            best_fit(own.tolist(), [sources[i] for i in rest], [clusters[i] for i in rest], capacity, limit), np.int64
        )
        filled = np.bincount(places[:, 0], own) >= WELL_FILLED * capacity
        done = filled[places[:, 0]] | (limit >= len(rest))
        numbers, places[done, 0] = np.unique(places[done, 0], return_inverse=True)
        out[rest[done]] = places[done] + (used, 0)
        used, rest, limit = used + len(numbers), rest[~done], 2 * limit
    return out


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, most_per_source: int) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            rows = batch.slice(at, TEXTS_AT_ONCE)
            whole, rest = np.divmod(rows["size"].to_numpy(), capacity)
            tails = np.flatnonzero(rest)
            sources, clusters = (rows[name].take(pa.array(tails)).to_pylist() for name in ("source", "cluster"))
            places = dense_fit(rest[tails], sources, clusters, capacity, most_per_source)
            used = int(places[:, 0].max(initial=-1)) + 1
            full = np.repeat(np.arange(rows.num_rows), whole)
            piece = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
            columns = {
                "sequence_id": next_id + np.concatenate((places[:, 0], used + np.arange(len(full)))),
                "offset": np.concatenate((places[:, 1], np.zeros(len(full), np.int64))),
                "doc_id": rows["doc_id"].take(pa.array(np.concatenate((tails, full)))),
                "start": np.concatenate((whole[tails], piece)) * capacity,
                "size": np.concatenate((rest[tails], np.full(len(full), capacity))),
            }
            yield pa.RecordBatch.from_pydict(columns)
            next_id += used + len(full)


def packed_sequences(
    docs: DataFrame, capacity: int = 32_768, most_per_source: int = 4, near_copies: bool = False
) -> DataFrame:
    """(sequence_id, offset, doc_id, start, size): which characters of each text go where.

    Every text is followed by one end mark, so its size is its length plus one, and an empty or null text takes one
    place. Texts over `capacity` fill whole sequences with their first pieces; the last piece is packed like any other
    text. A sequence never holds two equal texts (empty ones aside). It holds up to `most_per_source` texts of one source,
    or more if it couldn't be filled otherwise; null sources are free. Neighbouring rows of a partition are packed together, and an input in mixed order stays mixed.

    With `near_copies`, a sequence doesn't hold two near duplicates either. That takes fingerprints of all texts; without
    it, nothing is shuffled.
    """
    length = F.length(F.coalesce("text", F.lit(""))).cast("long")
    slim = docs.select("doc_id", (length + 1).alias("size"), "source", "text")
    slim = _with_near_copies(slim) if near_copies else slim.withColumn("cluster", F.xxhash64("text")).drop("text")
    slim = slim.withColumn("cluster", F.when(F.col("size") > 1, F.col("cluster")))
    schema = f"sequence_id bigint, offset bigint, doc_id {dict(docs.dtypes)['doc_id']}, start bigint, size bigint"
    return slim.mapInArrow(lambda batches: _packed(batches, capacity, most_per_source), schema)


def _with_near_copies(slim: DataFrame) -> DataFrame:
    """`slim` in its order, with its texts replaced by `cluster`: the first row of each one's group of near duplicates."""
    keys = ("doc_id", "size", "source", "row")
    prints = stored(fingerprints(slim.withColumn("row", F.monotonically_increasing_id()), keys=keys), "fingerprints")
    grouped = with_first_member(prints, ("row",), distance=3)
    return in_order(grouped.select(*keys, F.col("first.row").alias("cluster")), "row").drop("row")
