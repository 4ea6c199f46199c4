"""Drawing documents that resemble a target collection, by importance resampling on hashed word runs.

Runs of one and two words are counted in a fixed number of buckets, over all documents and over the target texts. A bucket
that is commoner in the target adds to a document's weight, a rarer one takes away. Random numbers fixed by the documents'
ids (Gumbel noise) turn the highest sums of weight and noise into a draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.llm.storage import stored
from prognos.operators.ordering import with_serial

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Keeps digits, letters (A-Z in lower case) and bytes of non-ASCII characters; anything else separates words.
WORD_BYTES = bytes(
    b if b >= 0x80 or b in LETTERS + b"0123456789" else b + 32 if b + 32 in LETTERS else 0x20 for b in range(256)
)
#: Rows whose features are held at once.
ROWS_AT_ONCE = 1024


@lru_cache
def run_patterns(longest: int) -> tuple[regex.Pattern, ...]:
    """For each length up to `longest`, a pattern of as many whole words with single spaces between them."""
    return tuple(regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(longest))


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to `longest` words, repeats included; null has none."""
    line = b" ".join((text or "").encode().translate(WORD_BYTES).split())
    spans = chain.from_iterable(pattern.finditer(line, overlapped=True) for pattern in run_patterns(longest))
    found = np.fromiter((crc32(span[0]) for span in spans), np.uint32)
    return line.count(b" ") + bool(line), found % np.uint32(buckets)


def _hashed(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            found = [feature_buckets(text.as_py(), longest, buckets) for text in rows["text"]]
            columns = {
                "doc_id": rows["doc_id"],
                "n_words": pa.array([words for words, _ in found], pa.int64()),
                "n_features": pa.array([len(own) for _, own in found], pa.int64()),
                "features": pa.array([own.astype("<u2").tobytes() for _, own in found], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _totals(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that a task met."""
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        for own in batch["features"]:
            total += np.bincount(np.frombuffer(own.as_buffer(), "<u2"), minlength=buckets)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = (gains[np.frombuffer(features.as_buffer(), "<u2")] for features in batch["features"])
        weights = pa.array([int(g.sum()) // len(g) if len(g) else 0 for g in own], pa.int64())
        names = ["doc_id", "n_words", "n_features"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), weights], [*names, "weight"])


def hashed_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, n_features, features) of every text; `features` holds a 16-bit number for each."""
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_words bigint, n_features bigint, features binary"
    return texts.select("doc_id", "text").mapInArrow(partial(_hashed, longest=longest, buckets=buckets), schema)


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features fell in each bucket; the driver receives one row per bucket."""
    parts = hashed.select("features").mapInArrow(partial(_totals, buckets=buckets), "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, with one feature added to every bucket."""
    all_source, all_target, extra = float(source.sum()), float(target.sum()), len(source)
    gains = [
        1000 * log((t + 1.0) * (all_source + extra) / ((s + 1.0) * (all_target + extra)))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ]
    return np.floor(gains).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, fixed by the id and the seed; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resampled(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs`; `rank` is null for those not drawn.

    `percent` of the documents with at least `least_words` words are drawn, the highest scores first, ties in ascending
    order of id, null ids first. `target` needs a column `text`. Null and empty texts have no features and weight 0; rows
    with equal ids are documents of their own. Without target texts, the weights only favour rare words. `buckets` may be
    65,536 at most, since features are kept as 16-bit numbers between the two passes.

    Each text is scanned once. Ranks are counted within each score, of which there are some ten thousand at any size.
    """
    if buckets > 1 << 16:
        raise ValueError("at most 65536 buckets")
    hashed = stored(hashed_features(docs, longest, buckets), "hashed-features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted, buckets))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, n_features bigint, weight bigint"
    weighed = hashed.mapInArrow(partial(_weighed, gains=gains), schema)
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = stored(weighed.select("*", score.alias("score"), (F.col("n_words") < least_words).alias("short")), "scores")
    drawn = percent * scored.filter(~F.col("short")).count() // 100
    order = [F.col("short"), F.col("score").desc()]
    placed = with_serial(scored, ["short", "score"], order, [F.col("doc_id")], name="place")
    rank = F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
