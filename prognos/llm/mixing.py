"""Interleaving the rows of several sources so that every stretch of the result has the sources' target weights.

Rows are dealt in blocks, by worst-case fair weighted fair queueing. Ideally all sources flow at once, at rates in
proportion to their weights, and those that run out leave their share to the others. A block may be dealt once its first
row would have begun to flow; of these blocks, that which would be through first comes next. So no source is ever a whole
block ahead of or behind its exact target, however long the result is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from prognos.llm.storage import free_name, stored

#: Blocks of the schedule that are held in memory at once.
BLOCKS_AT_ONCE = 1 << 20


def dealt_blocks(rows: list[int], weights: list[float], block_rows: int) -> Iterator[tuple[int, int, int]]:
    """(stream, block, position) in dealt order: where the first row of each block of each stream goes.

    Weights are positive. The last block of a stream may be short.
    """
    by_end = sorted((n / weights[s], s) for s, n in enumerate(rows) if n)
    flowing = list(accumulate(weights[s] for _, s in reversed(by_end)))[::-1]
    phases, at, time = [], 0.0, 0.0  # a phase ends when a stream runs out
    for (end, _), together in zip(by_end, flowing, strict=True):
        phases.append((at, time, together))
        at, time = at + (end - time) * together, end
    waiting = [(0.0, s) for _, s in by_end]
    heapq.heapify(waiting)
    ready: list[tuple[float, int]] = []
    done, position, phase = [0] * len(rows), 0, 0
    while waiting or ready:
        while phase + 1 < len(phases) and phases[phase + 1][0] <= position:
            phase += 1
        since, time, together = phases[phase]
        now = (time + (position - since) / together) * (1 + 1e-12)  # rounding must not hold a block back
        while waiting and (waiting[0][0] <= now or not ready):
            s = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (min(done[s] + block_rows, rows[s]) / weights[s], s))
        s = heapq.heappop(ready)[1]
        yield s, done[s] // block_rows, position
        size = min(block_rows, rows[s] - done[s])
        done[s] += size
        position += size
        if done[s] < rows[s]:
            heapq.heappush(waiting, (done[s] / weights[s], s))


def _schedule(spark: SparkSession, rows: list[int], weights: list[float], block_rows: int) -> DataFrame:
    """The blocks of `dealt_blocks` as a table (stream, block, start)."""
    blocks, parts = dealt_blocks(rows, weights, block_rows), []
    while True:
        columns = list(zip(*islice(blocks, BLOCKS_AT_ONCE), strict=True)) or [(), (), ()]
        part = pa.table([pa.array(c, pa.int64()) for c in columns], ["stream", "block", "start"])
        if parts and not part.num_rows:
            return reduce(DataFrame.union, parts)
        parts.append(stored(spark.createDataFrame(part), "mixing-schedule"))


def target_weights(sources: list[Row], given: dict[str, float]) -> list[float]:
    """A positive weight for each of `sources` (source, count); see with_mix_position()."""
    known = [given[r["source"]] for r in sources if r["source"] in given]
    unit = 1.0
    if known:
        others = sum(r["count"] ** 0.5 for r in sources if r["source"] not in given)
        unit = sum(known) / len(known) / max(1.0, others)
    weights = [given.get(r["source"], unit * r["count"] ** 0.5) for r in sources]
    least = 1e-9 * max(weights, default=0.0) or 1.0
    return [max(least, w) for w in weights]


def with_mix_position(
    docs: DataFrame, position: str, weights: dict[str, float] | None = None, block_rows: int = 16
) -> DataFrame:
    """`docs` with a column `position`: 0, 1, 2 ... in mixed order. All rows stay, repeated ones too.

    `weights` gives target weights by source; sources that it leaves out together weigh the mean of the given ones. By
    default a source weighs the square root of its rows, which lifts small sources without starving large ones. Rows
    with a null source are one more source. Within a source, rows come in the order of a hash. A weight of zero puts a
    source behind the others.
    """
    sources = docs.groupBy("source").count().orderBy(F.desc("count"), "source").collect()
    rows = [r["count"] for r in sources]
    total = sum(rows)
    schedule = _schedule(docs.sparkSession, rows, target_weights(sources, weights or {}), block_rows)

    stream_c, bucket_c, at_c, plan_c, order_c = (free_name(docs, x) for x in ("stream", "bucket", "at", "plan", "order"))
    name_c = free_name(docs, "name")
    numbers = docs.sparkSession.createDataFrame(
        [(r["source"], i) for i, r in enumerate(sources)], f"`{name_c}` string, `{stream_c}` long"
    )
    keyed = docs.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col(name_c)))
    keyed = keyed.withColumn(order_c, F.xxhash64("doc_id", "text"))
    keyed = keyed.withColumn(bucket_c, F.pmod(order_c, F.lit(int(total**0.5) + 1)))
    inside = F.row_number().over(Window.partitionBy(stream_c, bucket_c).orderBy(order_c)) - 1

    counts = keyed.groupBy(F.col(stream_c).alias("stream"), F.col(bucket_c).alias("bucket")).count()
    plans = _bucket_plans(counts, schedule, block_rows).select(
        F.col("stream").alias(stream_c), F.col("bucket").alias(bucket_c), F.struct("before", "starts").alias(plan_c)
    )
    placed = keyed.withColumn(at_c, inside).join(plans, [stream_c, bucket_c])
    before = F.col(plan_c)["before"]
    placed = placed.withColumn(at_c, F.col(at_c) + before)
    block = F.floor(F.col(at_c) / block_rows) - F.floor(before / block_rows)
    where = F.get(F.col(plan_c)["starts"], block.cast("int"))["start"] + F.pmod(F.col(at_c), F.lit(block_rows))
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], where.cast("long").alias(position))


def _bucket_plans(counts: DataFrame, schedule: DataFrame, block_rows: int) -> DataFrame:
    """(stream, bucket, before, starts) from (stream, bucket, count): the rows of the stream in earlier buckets, and where
    the blocks that the bucket has rows of start."""
    earlier = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    first, last = F.floor(F.col("before") / block_rows), F.floor((F.col("before") + F.col("count") - 1) / block_rows)
    blocks = counts.select("stream", "bucket", "before", F.explode(F.sequence(first, last)).alias("block"))
    starts = F.sort_array(F.collect_list(F.struct("block", "start"))).alias("starts")
    return blocks.join(schedule, ["stream", "block"]).groupBy("stream", "bucket", "before").agg(starts)


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 16) -> DataFrame:
    """`docs` in mixed order with `mix_position`; written out, each file holds one stretch of the order."""
    position = free_name(docs, "mix_position")
    return in_order(with_mix_position(docs, position, weights, block_rows), position)


def in_order(docs: DataFrame, position: str) -> DataFrame:
    """Sorted by `position` over all partitions."""
    return docs.repartitionByRange(position).sortWithinPartitions(position)
