"""One runnable job per corpus operation; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import filter_audit, language, lm, mixing, neighbours, packing, quality, resampling, simhash
from prognos.llm import token_counts, tokens
from prognos.llm import toxicity as toxic
from prognos.llm.storage import shared_folder
from prognos.sources.fs import source_tag


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(by: int) -> Column:
    """Deals documents into `by` parts by a checksum of their id; a null id falls in part 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % by, F.lit(0))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document's text, and whether the learned rules keep it."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxic.toxicity_report(docs, labels, held_out=_remainder(4) == 2)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicate_report(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, interleaved so that each stretch has the sources' target weights."""
    return mixing.mixed(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of fixed length, near duplicates apart."""
    return packing.packed_sequences(_table(spark, folder, "documents"), near_copies=True)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to flat files and read back their places and checksums."""
    return tokens.tokenized(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def text_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.language_report(_table(spark, folder, "documents"), held_out=_remainder(3) == 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def text_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """How usual the wording of every document is in the whole corpus."""
    return lm.backoff_scores(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark texts; all are listed with their score."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document; each folder of tables has a cache of counts in the shared folder."""
    cache = f"{shared_folder(spark)}/token-cache/{source_tag(folder)}"
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer, cache)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in all orders in which they could be applied."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
