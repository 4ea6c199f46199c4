"""SimHash fingerprints of texts, and near duplicates by their Hamming distance.

Links are found with the general pigeonhole principle. The 64 bits are dealt into groups of correlated bits, and group i
gets a threshold t_i so that the (t_i + 1) add up to one more than the allowed distance. Two fingerprints within that
distance then differ by at most t_i bits in some group i, so probing each group within its own threshold finds them all.
Unequal thresholds are chosen by dynamic programming on the estimated number of candidates. Candidates are verified on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.graph import component_roots
from prognos.llm.storage import free_name, stored

BITS = 64
SEED = 42
#: Hashes that are held at once before their bits are counted.
HASHES_AT_ONCE = 1 << 20


def shingle_hashes(text: str | None, width: int) -> list[int]:
    """XXH64 of every run of `width` words, A-Z in lower case; of all words if there are fewer, none without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - width + 1)
    stops = ends[min(width, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    return [digest(line[i:j], SEED) for i, j in zip(starts[:last].tolist(), stops.tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of `counts` hashes, the bits that are set in over half of them; 0 for an empty run.

    Eight counters of one byte each share a 64-bit word, so at most 255 hashes are added before they are widened.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    pieces = -(-sizes // 255)
    first = np.concatenate(([0], np.cumsum(pieces)[:-1]))
    inside = np.arange(pieces.sum()) - np.repeat(first, pieces)
    starts = np.repeat(np.concatenate(([0], np.cumsum(sizes)[:-1])), pieces) + 255 * inside
    every_eighth = np.uint64(0x0101010101010101)
    for shift in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(shift)) & every_eighth, starts)
        totals = np.add.reduceat(packed.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            is_set = (2 * totals[:, byte] > sizes).astype(np.uint64)
            out[full] |= is_set << np.uint64(8 * byte + shift)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, hashes, counts = [], [], []
        for text in batch["text"]:
            own = shingle_hashes(text.as_py(), width)
            hashes += own
            counts.append(len(own))
            if len(hashes) >= HASHES_AT_ONCE:
                found.append(majority_bits(np.array(hashes, np.uint64), np.array(counts)))
                hashes, counts = [], []
        found.append(majority_bits(np.array(hashes, np.uint64), np.array(counts, np.int64)))
        kept = batch.drop_columns(["text"])
        yield kept.append_column("bits", pa.array(np.concatenate(found).view(np.int64)))


def fingerprints(docs: DataFrame, shingle_words: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keys` of each row and `bits`, the fingerprint of its whole text as a signed 64-bit integer.

    A bit is 1 if over half of the text's shingles have it set in their hash, repeats included. A null text, or one
    without words, has fingerprint 0. Repeated rows stay repeated.
    """
    slim = docs.select(*keys, "text")
    schema = slim.drop("text").schema.add("bits", "long")
    return slim.mapInArrow(lambda batches: _fingerprint_batches(batches, shingle_words), schema)


def _bit_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        for at in range(0, len(batch), 1 << 16):
            part = batch["bits"].to_numpy(np.int64)[at : at + (1 << 16)]
            bits = np.unpackbits(part.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)
            bits = bits.astype(np.float32)
            total += bits.T @ bits
    i, j = np.indices((BITS, BITS))
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel().astype(np.int64)})


def co_occurrence(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set: a 64 x 64 matrix over all rows."""
    sums = prints.select("bits").mapInPandas(_bit_counts, "i int, j int, n bigint").groupBy("i", "j").agg(F.sum("n"))
    out = np.zeros((BITS, BITS))
    for i, j, n in sums.collect():
        out[i, j] = n
    return out


def correlated_groups(both: np.ndarray, rows: int, groups: int) -> list[list[int]]:
    """The bits in `groups` groups of about equal size; each takes the bits most correlated with those it has."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs((both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for left in range(groups, 0, -1):
        size = -(-len(free) // left)
        own = [min(free, key=lambda b: (spread[b], b))]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(free, key=lambda b: (related[b, own].mean(), -b)))
            free.remove(own[-1])
        out.append(sorted(own))
    return out


def best_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """A threshold for each group (-1: not probed) with (t + 1) summing to distance + 1, at the least total cost.

    `costs[i][t]` is the cost of probing group i within t bits.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, min(len(own), distance + 1 - used)):
                offer = (cost + (own[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in step or offer < step[used + t + 1]:
                    step[used + t + 1] = offer
        best = step
    return best[distance + 1][1]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probe_costs(rows: int, pairs: float, differ: np.ndarray, distance: int) -> list[float]:
    """Rows sent plus pairs compared when a group of bits is probed within 0, 1 ... `distance` bits.

    `pairs` rows agree in the whole group; `differ` is how often two rows differ in each of its bits.
    """
    odds = float((differ / (1 - differ)).sum())
    return [
        rows * comb(len(differ), t) + pairs * (1 + sum(odds**k for k in range(1, t + 1))) for t in range(distance + 1)
    ]


def cheapest_groups(both: np.ndarray, rows: int, distance: int) -> list[list[int]]:
    """The bits in as many groups as promise the least work.

    Few groups take more probes, whose number grows with the rows; many groups have short keys, under which the pairs to
    compare grow with the square of the rows. Pairs are estimated as if bits were independent.
    """
    differ = differing_share(both, rows)

    def work(groups: list[list[int]]) -> float:
        pairs = [rows * rows / 2 * float(np.prod(1 - differ[group])) for group in groups]
        costs = [probe_costs(rows, n, differ[group], distance) for n, group in zip(pairs, groups, strict=True)]
        return sum(own[t] for own, t in zip(costs, best_thresholds(costs, distance), strict=True) if t >= 0)

    return min((correlated_groups(both, rows, n) for n in range(max(2, distance), 1, -1)), key=work)


def differing_share(both: np.ndarray, rows: int) -> np.ndarray:
    """How often two rows differ in each bit."""
    share = np.diag(both) / max(rows, 1)
    return np.clip(2 * share * (1 - share), 1e-9, 0.5)


def probe_plan(prints: DataFrame, distance: int) -> list[int]:
    """The masks under which two fingerprints within `distance` bits must agree at least once."""
    rows = prints.count()
    both = co_occurrence(prints)
    groups, differ, costs = cheapest_groups(both, rows, distance), differing_share(both, rows), []
    for group in groups:
        same = prints.groupBy(F.col("bits").bitwiseAND(_mask(group))).count()
        pairs = same.agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)).first()[0] or 0.0
        costs.append(probe_costs(rows, pairs, differ[group], distance))
    return [
        _mask([b for b in group if b not in left_out])
        for group, t in zip(groups, best_thresholds(costs, distance), strict=True)
        if t >= 0
        for left_out in combinations(group, t)
    ]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(u, v): all pairs u < v of the distinct fingerprints in `bits` that differ by 1 to `distance` bits."""
    probes = F.explode(
        F.array(*[F.struct(F.lit(i).alias("probe"), F.col("bits").bitwiseAND(m).alias("key")) for i, m in
                  enumerate(probe_plan(prints, distance))])
    )
    left = prints.select(F.col("bits").alias("u"), probes.alias("at")).select("u", "at.probe", "at.key")
    right = left.withColumnRenamed("u", "v")
    near = (F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= distance)
    same_key = (left["probe"] == right["probe"]) & (left["key"] == right["key"])
    return left.join(right, same_key & near).select("u", "v").distinct()


def with_first_member(prints: DataFrame, keys: tuple[str, ...], distance: int) -> DataFrame:
    """`prints` with `first`: the keys of the first row that its links lead to, in the order of the keys, nulls last.

    Equal fingerprints are linked through their shared value, never as pairs.
    """
    order = F.struct(*[c for k in keys for c in (F.col(k).isNull().alias(f"no_{k}"), F.col(k))])
    distinct = stored(prints.groupBy("bits").agg(F.min(order).alias("first")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("bits"), distance))
    members = distinct.join(roots.select(F.col("u").alias("bits"), F.col("v").alias("root")), "bits", "left")
    members = members.withColumn("root", F.coalesce("root", "bits"))
    first = members.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(members.select("bits", "root").join(first, "root").drop("root"), "bits")


def near_duplicate_report(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): 16 hexadecimal digits, and the smallest doc_id that links lead to.

    Two rows are linked if their fingerprints differ by at most `distance` bits, so equal texts always are, as are all
    texts without words. component_id is null only where no row of the group has a doc_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    return with_first_member(prints, ("doc_id",), distance).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates, whole and with all its columns: that with the smallest doc_id.

    Where several texts of a group share that doc_id, the first by hash stays; of rows equal in both, any one.
    """
    key = free_name(docs, "row_key")
    row_key = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.xxhash64("text"))
    slim = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = stored(fingerprints(slim, shingle_words, ("doc_id", "text_hash")), "fingerprints")
    first = with_first_member(prints, ("doc_id", "text_hash"), distance).select("first.*").distinct()
    kept = first.select(
        F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text_hash").alias(key)
    )
    return docs.withColumn(key, row_key).join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
