"""What each filter of a corpus removes, in every order in which the filters could be applied.

Documents are counted by the set of filters that they fail. From these few counts per source, one walk through all subsets
of filters gives how many documents survive each subset: neighbours in the walk differ by one filter (a Gray code), so a
step only looks at which counts that filter touches. Every figure of every order is a difference of two survivors.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
MEASURES = ("docs", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_checks(text: Column) -> dict[str, Column]:
    """Whether a text is A: under 50 words, B: repetitive, C: over 5 % capitals, D: with symbols of markup or tables."""
    inner = F.btrim(text, F.lit(SPACES))
    words = F.split(inner, r"[\x20\x09-\x0D]+")
    none = (inner == "").cast("int")  # an empty text still splits into one empty word
    return {
        "A": F.size(words) - none < 50,
        "B": 100 * (F.size(F.array_distinct(words)) - none) < 65 * (F.size(words) - none),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """For each subset of filters (a bitmap), the sum of the rows of `counts` that fail none of them.

    `fails` has the bitmap of failed filters of each row.
    """
    active_fails, alive = np.zeros(len(fails), int), counts.sum(axis=0)
    out = np.zeros((1 << filters, counts.shape[1]), np.int64)
    out[0], subset = alive, 0
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        touched = (fails & toggled) > 0
        if subset & toggled:
            alive = alive - counts[touched & (active_fails == 0)].sum(axis=0)
            active_fails[touched] += 1
        else:
            active_fails[touched] -= 1
            alive = alive + counts[touched & (active_fails == 0)].sum(axis=0)
        out[subset] = alive
    return out


def audit_orders(part: str, fails: np.ndarray, counts: np.ndarray, names: str) -> pd.DataFrame:
    """The rows of one part; `counts` has a column for each of MEASURES."""
    left, full = survivors(fails, counts, len(names)), (1 << len(names)) - 1
    failing = {name: int(counts[(fails >> i & 1) > 0, 0].sum()) for i, name in enumerate(names)}
    rows, removed_in_all = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        subset = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            lost = left[subset] - left[subset | bit]
            subset |= bit
            removed_in_all[name] += int(lost[0])
            alone = left[full ^ bit, 0] - left[full, 0]
            rows.append((part, "".join(order), step, left[subset, 0], lost[0], failing[name] - lost[0], alone, *lost[1:], name))
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost", "name"])
    return out.assign(shapley=out["name"].map(removed_in_all)).drop(columns="name")


def filter_interactions(docs: DataFrame, labels: DataFrame, copies: str = "E") -> DataFrame:
    """One row for each source (`part`), order of the filters and step; see AUDIT_SCHEMA.

    The filters are those of `text_checks` and `copies`, which fails every document whose text a row with a smaller id
    has, in any source. Null and empty texts are equal; null ids count as the largest, and rows that share the smallest id
    all pass. A null source is the part "". `good_lost` and `toxic_lost` count removed documents that `labels` (doc_id,
    quality, toxic) marks with quality 1 and toxic 1; of repeated labels, one such mark is enough. An empty table has no
    parts and gives no rows.

    Texts are read once and never shuffled. Spark keeps only the first rows of each text before it shuffles them, so many
    copies don't meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    checks = text_checks(text)
    names = "".join(checks) + copies
    failed = sum((F.when(check, 1 << i).otherwise(0) for i, check in enumerate(checks.values())), F.lit(0))
    checked = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("fails"),
                          F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    slim = stored(checked.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-checks")

    copy_bit = 1 << len(checks)
    first = F.rank().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    firsts = slim.withColumn("place", first).filter("place = 1")
    # All rows count as copies at first; those that aren't are moved to the set without that filter.
    moves = F.explode(F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(sign).alias("sign")) for bit, sign in ((copy_bit, -1), (0, 1))]))
    counted = slim.select("part", (F.col("fails") + copy_bit).alias("fails"), F.lit(1).alias("docs"), "good", "toxic")
    moved = firsts.select("part", "fails", "good", "toxic", moves.alias("move")).select(
        "part", (F.col("fails") + F.col("move.bit")).alias("fails"), F.col("move.sign").alias("docs"),
        *[(F.col(name) * F.col("move.sign")).alias(name) for name in ("good", "toxic")])
    cells = counted.unionByName(moved).groupBy("part", "fails").agg(*[F.sum(name).alias(name) for name in MEASURES])

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return audit_orders(key[0], rows["fails"].to_numpy(), rows[list(MEASURES)].to_numpy(), names)

    return cells.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)
