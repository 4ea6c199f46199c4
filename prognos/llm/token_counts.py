"""How many tokens each text has, looked up in a cache of counts.

A cache holds the number of tokens of each text that was ever counted, under the text's SHA-256 and a digest of the
tokenizer. Only texts that it lacks are encoded, each once however often it occurs, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm.storage import stored
from prognos.llm.tokens import Remembered
from prognos.sinks import finished_runs, new_run

CACHE_SCHEMA = "digest binary, n_tokens bigint"
#: White space with the word behind it. No token of a byte-level tokenizer reaches from a word into the space after it.
PIECES = re.compile(r"\s*\S+|\s+")
#: Characters that Python takes for white space, and tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    """Counts tokens as the tokenizer in a file gives them, without adding any; its special strings in a text count as one.

    With a byte-level tokenizer that doesn't change texts, the counts of pieces add up to that of the text, so each piece
    is encoded once. With any other one, and for texts with rare separators, the whole text is encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splits = parts["pre_tokenizer"] or {}
        plain_marks = not any(
            mark["lstrip"] or mark["rstrip"] or re.search(r"\s", mark["content"]) for mark in parts["added_tokens"]
        )
        self.in_pieces = (
            splits.get("type") == "ByteLevel"
            and splits["use_regex"]
            and not splits["add_prefix_space"]
            and parts["normalizer"] is None
            and plain_marks
        )
        self.pieces = Remembered(self._encoded)

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        if self.in_pieces and not SEPARATORS.search(text):
            return sum(self.pieces[piece[0]] for piece in PIECES.finditer(text))
        return self._encoded(text)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    """One counter for all tasks of a worker process, so that each starts with the pieces of those before."""
    return TokenCounter(path)


def tokenizer_digest(path: str) -> str:
    """Names what a count depends on besides the text: the tokenizer's file and the version of the library."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()[:16]


def _count_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        counts = pa.array([counter.count(text.as_py()) for text in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["digest"], counts], ["digest", "n_tokens"])


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """(digest, n_tokens) of all finished runs that counted with this tokenizer; None before the first."""
    runs = finished_runs(spark, cache, version)
    return spark.read.schema(CACHE_SCHEMA).parquet(*runs) if runs else None


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text, one row per row of `docs`.

    `tokenizer` is a tokenizer file that all machines have, `cache` a folder that they share; it is made when needed.
    A null text counts as empty: no bytes, no tokens. Rows with equal or null ids stay, each with its own text's count.

    One row stands for each text that the cache lacks, picked by a hash of its id. The texts are joined to these picks by
    text and id together, so a text that fills a third of the rows doesn't meet in one task. A stopped run leaves the
    cache as it was. Rows that repeat both id and text, and runs side by side, may count a text twice, which does no harm.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce("text", F.lit(""))
    keys = (F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64("doc_id").alias("pick"))
    slim = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), *keys), "text-digests")
    misses = slim.groupBy("digest").agg(F.min("pick").alias("pick"))
    known = cached_counts(spark, cache, version)
    if known is not None:
        misses = misses.join(known, "digest", "left_anti")
    texts = docs.select(*keys, text.alias("text")).join(misses, ["digest", "pick"], "left_semi").select("digest", "text")
    counted = texts.mapInArrow(lambda batches: _count_batches(batches, tokenizer), CACHE_SCHEMA)
    counted.write.parquet(new_run(cache, version))
    # Stored, so that Spark can split the join below where one text has very many rows.
    counts = stored(cached_counts(spark, cache, version).dropDuplicates(["digest"]), "token-counts")
    return slim.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
