"""Approximate nearest neighbours by learned partitions.

The neighbour graph of a sample is cut into parts of equal size with few edges between them. A softmax classifier learns
the parts and then files every vector under its likeliest one. A query looks into the several parts that are likeliest
for it, where exact distances decide. How many these have to be is measured on vectors that the classifier hasn't seen: few
where vectors form clusters, over half of all where they hardly do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.llm.storage import stored

#: Vectors and queries that meet in one group.
BLOCK_ROWS = 8192
#: Vectors of the sample for each part, so that the classifier has enough examples.
PART_SAMPLE = 32
#: Tables that would have fewer parts are searched whole.
LEAST_PARTS = 16


def neighbour_graph(vectors: np.ndarray, neighbours: int = 10) -> np.ndarray:
    """The nearest `neighbours` of each vector, by number."""
    squares, out = (vectors**2).sum(axis=1), []
    neighbours = min(neighbours, len(vectors) - 1)
    for at in range(0, len(vectors), 512):
        far = squares - 2 * vectors[at : at + 512] @ vectors.T
        far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
        out.append(np.argpartition(far, neighbours - 1, axis=1)[:, :neighbours] if neighbours else far[:, :0].astype(int))
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part for each vector, all about equally large, with few neighbours in different parts.

    Halving along main directions gives the start; then vectors move to the part that most of their neighbours are in,
    while that part has room.
    """
    part = np.zeros(len(vectors), int)
    groups = [np.arange(len(vectors))]
    while len(groups) < parts:
        halves = []
        for own in groups:
            centred = vectors[own] - vectors[own].mean(axis=0)
            along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
            halves += np.array_split(own[np.argsort(along, kind="stable")], 2)
        groups = halves
    for i, own in enumerate(groups):
        part[own] = i
    graph = neighbour_graph(vectors)
    sizes, room = np.bincount(part, minlength=len(groups)), int(1.1 * len(vectors) / len(groups)) + 1
    for _ in range(rounds):
        moved = 0
        for i, near in enumerate(part[graph]):
            counts = np.bincount(near, minlength=len(groups)) * (sizes < room)
            best = int(counts.argmax())
            if counts[best] > (near == part[i]).sum():
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i], moved = best, moved + 1
        if not moved:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights (with a last row for the bias) and scale of a softmax classifier of the balanced parts."""
    part = balanced_parts(vectors, parts)
    scale = np.sqrt((vectors**2).mean(axis=0)) + 1e-12
    inputs = np.hstack([vectors / scale, np.ones((len(vectors), 1))])
    wanted = np.eye(part.max() + 1)[part]
    weights, memory = np.zeros((inputs.shape[1], wanted.shape[1])), 1e-8
    for _ in range(steps):
        odds = inputs @ weights
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (wanted - odds) / len(inputs) - 1e-4 * weights
        memory = memory + gradient**2
        weights = weights + 0.3 * gradient / np.sqrt(memory)
    return weights, scale


def odds_of(vectors: np.ndarray, weights: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For each vector, a number per part that is higher the likelier the part is."""
    return vectors / scale @ weights[:-1] + weights[-1]


def probes_needed(unseen: np.ndarray, vectors: np.ndarray, router: tuple[np.ndarray, np.ndarray], count: int, recall: float) -> int:
    """Into how many of its likeliest parts a query looks to find a share `recall` of its `count` neighbours.

    Measured with `unseen` vectors as queries. Their neighbours in a sample are further away than those in a whole table,
    so a table's recall is higher rather than lower.
    """
    part, order = odds_of(vectors, *router).argmax(axis=1), np.argsort(-odds_of(unseen, *router), axis=1, kind="stable")
    places, squares = [], (vectors**2).sum(axis=1)
    for vector, route in zip(unseen, order, strict=True):
        near = np.argsort(squares - 2 * vectors @ vector)[:count]
        places.append(np.argsort(route)[part[near]])
    return int(np.quantile(np.concatenate(places), recall, method="higher")) + 1 if places else order.shape[1]


def learn_router(rows: DataFrame, sample_rows: int, count: int, recall: float) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """A router and the number of parts to probe, from about `sample_rows` different vectors.

    Vectors are chosen by their hash on the executors, so the driver receives no others. A small table is one part.
    """
    share = min(1.0, sample_rows / max(1, rows.count()))
    place = F.pmod(F.xxhash64("embedding"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    chosen = rows.filter(place < share).select("embedding").distinct().collect()
    sample = np.array(sorted(r[0] for r in chosen))
    if not len(sample):  # all rows hold one vector that wasn't chosen
        sample = np.array([rows.first()["embedding"]])
    sample = np.random.default_rng(0).permutation(sample)
    parts = len(sample) // PART_SAMPLE if len(sample) >= LEAST_PARTS * PART_SAMPLE else 1
    unseen, seen = np.split(sample, [len(sample) // 10 if parts > 1 else 0])
    router = fit_router(seen, parts)
    return router, probes_needed(unseen, seen, router, count, recall)


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of rows with an id and a finite vector of the usual length that isn't zero."""
    good = F.size("embedding") > 0
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good & ~odd)
    rows = rows.filter(F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("embedding") == (usual["n"] if usual else 0))


def _routes(batches: Iterator[pd.DataFrame], router: tuple[np.ndarray, np.ndarray], every: int) -> Iterator[pd.DataFrame]:
    """Each vector with its likeliest part, and queries with all parts, likeliest first."""
    for batch in batches:
        if len(batch):
            order = np.argsort(-odds_of(np.stack(batch["embedding"]), *router), axis=1, kind="stable").astype(np.int32)
            asks = batch["vec_id"] % every == 0
            yield batch.assign(parts=[own if all_parts else own[:1] for own, all_parts in zip(order, asks, strict=True)])


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The `count` nearest rows of each query by exact distance, ties to the smaller id.

    One matrix product finds each query's nearest rows up to rounding; only these get an exact distance.
    """
    found = [pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], float)})]
    if len(queries) and len(rows):
        vectors, ids = np.stack(rows["embedding"]), rows["vec_id"].to_numpy()
        squares, last = (vectors**2).sum(axis=1), min(count, len(rows)) - 1
        for at in range(0, len(queries), 64):
            asked = queries["query_id"].to_numpy()[at : at + 64]
            wanted = np.stack(queries["query"][at : at + 64])
            far = squares - 2 * wanted @ vectors.T
            far[asked[:, None] == ids] = np.inf
            rounding = 1e-9 * (squares.max() + (wanted**2).sum(axis=1))
            query, row = np.nonzero((far <= (np.partition(far, last, axis=1)[:, last] + rounding)[:, None]) & np.isfinite(far))
            score = np.sqrt(((vectors[row] - wanted[query]) ** 2).sum(axis=1))
            order = np.lexsort((ids[row], score, query))
            query, row, score = query[order], row[order], score[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < count
            found.append(pd.DataFrame({"query_id": asked[query[kept]], "vec_id": ids[row[kept]], "score": score[kept]}))
    return pd.concat(found)


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, count: int = 10, recall: float = 0.94, sample_rows: int = 8_000
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows of each query, a row whose vec_id is divisible by `every`.

    `score` is the Euclidean distance. The classifier learns from about `sample_rows` vectors; every row is indexed. A query
    looks into as many parts as finding a share `recall` of all neighbours took in the sample, and into more until they hold
    `count` others, so it gets fewer only if the table has no more. Large parts are dealt into blocks, so equal vectors don't
    meet in one task. Rows with an unusable vector take no part; of rows with one vec_id, all are candidates.
    """
    rows = _usable(vectors)
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    router, probes = learn_router(rows, sample_rows, count, recall)
    schema = "vec_id bigint, embedding array<double>, parts array<int>"
    routed = stored(rows.mapInPandas(lambda batches: _routes(batches, router, every), schema), "routed-vectors")
    filed = routed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    asked = routed.filter(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    before = F.sum("size").over(Window.partitionBy("query_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    routes = asked.select(F.col("vec_id").alias("query_id"), F.posexplode("parts").alias("place", "part"))
    routes = routes.join(filed.groupBy("part").agg(F.count("*").alias("size")), "part").withColumn("before", before)
    routes = routes.filter((F.col("place") < probes) | (F.coalesce("before", F.lit(0)) <= count)).select("query_id", "part")
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")).join(routes, "query_id")

    def blocks(of: DataFrame, name: str) -> DataFrame:
        return of.groupBy("part").agg(F.floor((F.count("*") - 1) / BLOCK_ROWS).alias(name))

    grid = F.broadcast(blocks(filed, "row_last").join(blocks(asked, "query_last"), "part"))
    filed = filed.join(grid, "part").withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.col("row_last") + 1))
    filed = filed.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), "query_last")))
    asked = asked.join(grid, "part").withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.col("query_last") + 1))
    asked = asked.withColumn("row_block", F.explode(F.sequence(F.lit(0).cast("long"), "row_last")))
    key = ("part", "row_block", "query_block")
    near = asked.select(*key, "query_id", "query").groupBy(*key).cogroup(
        filed.select(*key, "vec_id", "embedding").groupBy(*key)
    ).applyInPandas(lambda q, r: _nearest(q, r, count), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
