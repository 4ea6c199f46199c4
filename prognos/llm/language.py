"""The language of a text, from which languages' filters hold its byte 4-grams.

One Bloom filter holds all languages: each slot has a bit for every language, so two look-ups and an AND return all
languages that contain a 4-gram. Each language's hits are counted, less those expected by chance from how full its
bits are, and the most hits win.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 20
#: Odd multipliers of the two hash functions.
MULTIPLIERS = (2654435761, 2246822519)
LETTER = regex.compile(r"\p{L}")
BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Characters whose 4-grams are held at once.
PIECE = 1 << 20


def byte_grams(text: str) -> np.ndarray:
    """Every 4 neighbouring bytes of the lower-case text as one number."""
    raw = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    return raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple((grams * np.uint32(m)) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS)


@dataclass
class LanguageFilters:
    """`planes[i]` has the bits of languages 8i to 8i + 7 for each slot; `chance`: their rates of false hits."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of all corrected hits; "und" and 0 without letters or without any filter."""
        if not text or not self.languages or not LETTER.search(text):
            return "und", 0.0
        hits, total = np.zeros(8 * len(self.planes)), 0
        for at in range(0, len(text), PIECE):
            grams = byte_grams(text[at : at + PIECE])
            first, second = slots(grams)
            total += len(grams)
            hits += np.concatenate([np.bincount(p[first] & p[second], minlength=256) @ BITS_OF for p in self.planes])
        found = np.maximum(0, hits[: len(self.languages)] - self.chance * total) / (1 - self.chance)
        best = int(found.argmax())
        return self.languages[best], float(found[best] / max(found.sum(), 1e-9))


def build_filters(held: dict[str, np.ndarray]) -> LanguageFilters:
    """Filters of the 4-grams that each language holds."""
    languages = sorted(held)
    planes = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
    chance = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bit = np.uint8(1 << i % 8)
        for slot in slots(held[lang]):
            planes[i // 8][slot] |= bit
        chance[i] = min(0.99, ((planes[i // 8] & bit) > 0).mean() ** len(MULTIPLIERS))
    return LanguageFilters(languages, planes, chance)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) for each text, piece by piece."""
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            whole = text.as_py()
            for at in range(0, len(whole), PIECE):
                grams, counts = np.unique(byte_grams(whole[at : at + PIECE]), return_counts=True)
                columns = [pa.array([lang]).take(pa.array(np.zeros(len(grams), np.int8))), grams.astype(np.int64), counts]
                yield pa.RecordBatch.from_pydict(dict(zip(("lang", "gram", "n"), columns, strict=True)))


def sampled_texts(known: DataFrame, characters: int) -> DataFrame:
    """One row per text, with about as many `characters` of each language; a language that has fewer stays whole.

    A text is chosen by its hash, against a threshold from the language's size. So the executors choose, and the driver
    receives one row per language.
    """
    sizes = known.groupBy("lang").agg(F.sum(F.length("text"))).collect()
    if not sizes:
        return known
    share = F.create_map(*[F.lit(x) for lang, size in sizes for x in (lang, min(1.0, characters / max(size, 1)))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return known.filter(place < share[F.col("lang")]).dropDuplicates(["lang", "text"])


def learn_languages(docs: DataFrame, usable: Column, characters: int = 3_000_000, most_grams: int = 200_000) -> LanguageFilters:
    """Fit on a sample of about `characters` characters of each language, from rows with text where `usable` holds.

    A 4-gram belongs to each language where it is at least a third as frequent as in the language that uses it most. It
    is counted on the executors; the driver receives no text, only the `most_grams` commonest 4-grams of each language.
    """
    known = docs.filter(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text")
    grams = sampled_texts(known, characters).mapInArrow(_counted, "lang string, gram bigint, n bigint")
    counts = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = F.sum("n").over(Window.partitionBy("lang"))
    shares = counts.withColumn("share", F.col("n") / totals)
    most = F.max("share").over(Window.partitionBy("gram"))
    held = shares.withColumn("most", most).filter(3 * F.col("share") >= F.col("most"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = held.withColumn("place", place).filter(F.col("place") <= most_grams).select("lang", "gram").toPandas()
    return build_filters({lang: own.to_numpy(np.uint32) for lang, own in rows.groupby("lang")["gram"]})


def language_report(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every whole text, learned from the rows that `held_out` doesn't mark.

    `lang_pred` is "und" with score 0 for a null text, one without a letter, and every text if no row has a language. On a
    tie, the first language in alphabetical order wins. Repeated rows get a row each; an empty table gives none.
    """
    filters = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, ~held_out))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([filters.value.predict(x) for x in batch], columns=["lang_pred", "score"])

    found = docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
