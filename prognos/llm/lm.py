"""How usual a text's wording is, by a word-pair model of the corpus with stupid backoff.

A pair seen at least twice scores its count over that of its first word; any other word scores 0.4 times its share of
all words. Words are runs of anything but ASCII white space, with A-Z in lower case. The first word follows an empty one.

Texts are dealt into groups by hash. A group looks up each n-gram once, however often its texts have it, so a frequent
one is no burden. The count table is partitioned by the hash of the n-grams; a row holds all those that one group looks
up in one partition, which takes a fraction of the space of a row for every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
LEAST_COUNT = 2
#: Bytes of text for each partition of the count table, at most.
PARTITION_BYTES = 512 << 20
#: Groups of texts for each partition of the count table; several, so that partitions come out alike.
GROUPS = 4
#: Words whose hashes a group remembers.
REMEMBERED = 400_000
#: Odd factors that keep the hashes of pairs, and of words with another behind them, apart from those of single words.
PAIR, BEFORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Stands for any word; its count is that of all words.
ANY = np.zeros(1, np.uint64)


class WordHashes(dict):
    """The 64-bit hash of each word, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text; then, for the words of all texts in a row, the hashes of the pair that ends with
    the word, of the word, and of the word before it as the first of a pair."""
    known, sizes, parts = WordHashes(), [], [ANY[:0]]
    empty = known[b""]
    for text in texts:
        words = (text or "").encode().lower().split()
        sizes.append(len(words))
        if words:
            parts.append(np.fromiter(map(known.__getitem__, [b"", *words]), np.uint64, len(words) + 1))
    hashes = np.concatenate(parts)
    last = np.flatnonzero(hashes[1:] == np.uint64(empty))
    words, before = hashes[1:], hashes[:-1]
    words, before = np.delete(words, last), np.delete(before, last)
    return np.array(sizes, np.int64), before * PAIR + words, words, before * BEFORE


def packed(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then all next ones, and so on: the high bytes of small numbers compress to nothing."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _group_counts(group: int, texts: list[str | None], partitions: int) -> pa.Table:
    """How often the texts of a group have each n-gram: a row for each partition of the count table."""
    _, pairs, words, before = hashed_ngrams(texts)
    ngrams, counts = np.unique(np.concatenate([pairs, words, before]), return_counts=True)
    ngrams, counts = np.concatenate([ANY, ngrams]), np.concatenate([[len(words)], counts])
    part = (ngrams >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(partitions)))
    ends = [*starts[1:], len(ngrams)]
    return pa.table({
        "part": pa.array(part[starts].astype(np.int32)),
        "texts": pa.array([group] * len(starts), pa.int32()),
        "gaps": pa.array([packed(np.diff(ngrams[a:b], prepend=ANY)) for a, b in zip(starts, ends, strict=True)], pa.binary()),
        "counts": pa.array([packed(counts[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary()),
    })


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition of the count table: adds up the groups' counts, and answers each group with the sums of its own n-grams."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    own = [np.cumsum(unpacked(row["gaps"])) for row in rows]
    counts = np.concatenate([unpacked(row["counts"]) for row in rows])
    ends = np.cumsum([len(x) for x in own])
    ngrams, place = np.unique(np.concatenate(own), return_inverse=True)
    sums = np.zeros(len(ngrams), np.uint64)
    np.add.at(sums, place, counts)
    for row, a, b in zip(rows, [0, *ends[:-1]], ends, strict=True):
        answer = {"texts": row["texts"], "part": row["part"], "sums": packed(sums[place[a:b]])}
        yield pa.RecordBatch.from_pylist([answer], ANSWER)


ANSWER = pa.schema([("texts", pa.int32()), ("part", pa.int32()), ("sums", pa.binary())])


def _group_scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The mean score of each text of a group, from the corpus counts of the group's n-grams."""
    sizes, pairs, words, before = hashed_ngrams(texts["text"].to_pylist())
    ngrams = np.concatenate([ANY, np.unique(np.concatenate([pairs, words, before]))])
    sums = np.concatenate([unpacked(sums) for sums in answers.sort_by("part")["sums"].to_pylist()])
    paired = sums[np.searchsorted(ngrams, pairs)]
    alone = BACKOFF * sums[np.searchsorted(ngrams, words)] / sums[0]
    scores = np.log(np.where(paired >= LEAST_COUNT, paired / sums[np.searchsorted(ngrams, before)], alone))
    total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), scores, len(sizes))
    mean = pa.array(total / np.maximum(1, sizes), mask=sizes == 0)
    return pa.table({"doc_id": texts["doc_id"], "n_words": sizes, "score": mean})


def backoff_scores(docs: DataFrame, partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """(doc_id, n_words, score): the mean natural logarithm of the scores of a text's words, for every row.

    All texts are counted, repeated rows too. A text without words has a null score. A partition of the count table is
    held in memory as a whole, so there is at least one for every `partition_bytes` of text, and never fewer than
    `spark.sql.shuffle.partitions`.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // partition_bytes))
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(GROUPS * partitions)).cast("int")
    texts = docs.select("doc_id", "text", group.alias("texts"))
    counted = texts.groupBy("texts").applyInArrow(
        lambda key, rows: _group_counts(key[0].as_py(), rows["text"].to_pylist(), partitions),
        "part int, texts int, gaps binary, counts binary",
    )
    answers = counted.repartitionById(partitions, "part").mapInArrow(
        _corpus_counts, "texts int, part int, sums binary"
    )
    return texts.groupBy("texts").cogroup(answers.groupBy("texts")).applyInArrow(
        _group_scores, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, score double"
    )
