"""Token counts, importance resampling and the filter audit against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import permutations
from math import floor, log
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prognos.llm import filter_audit, resampling, token_counts
from tests.llm.test_corpus_operations import COLUMNS, made_up

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
# Made-up texts that are awkward for the operations.
AWKWARD = [
    (200, "A<|endoftext|>b  <|endoftext|> \n\n c  d\x1c e\t\tf "), (201, "²³ ½ don't WE'LL 12,345"), (202, "日本語 テキスト" * 50),
    (203, " \x0b\x0c "), (204, "one two " * 30), (205, "SHOUTING WORDS " * 30), (206, "a|b & c " * 40), (None, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    odd = [(i, text, None, "", None, None, None) for i, text in AWKWARD]
    copies = [(300 + i, "the same words again " * 20, None, "s0", None, None, None) for i in range(40)]
    return spark.createDataFrame(made_up() + odd + copies, COLUMNS).repartition(5).cache()


@pytest.fixture(scope="module")
def plain_tokens():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_token_counts_match_the_tokenizer_and_only_new_texts_are_encoded(spark, docs, plain_tokens, tmp_path):
    def rows(of):
        found = token_counts.token_counts(of, TOKENIZER, str(tmp_path / "cache"), limit=100)
        return Counter(map(tuple, found.collect()))

    def expected(of):
        counted = ((r.doc_id, len((r.text or "").encode()), plain_tokens(r.text)) for r in of.collect())
        return Counter((*row, row[2] > 100) for row in counted)

    def cached():
        return token_counts.cached_counts(spark, str(tmp_path / "cache"), token_counts.tokenizer_digest(TOKENIZER)).count()

    once = docs.dropDuplicates(["doc_id", "text"])
    some = once.filter("doc_id < 102")
    assert rows(some) == expected(some)
    assert cached() == some.select("text").distinct().count()
    assert rows(once) == expected(once)
    distinct = docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert cached() == distinct
    assert rows(docs) == expected(docs) and cached() == distinct
    assert token_counts.token_counts(docs.limit(0), TOKENIZER, str(tmp_path / "none")).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1'sS.,!é日 \n\t\r\x0b\x1c\x85  ​") | st.characters(exclude_categories=["Cs"])))
def test_counts_of_pieces_add_up(text):
    counter = token_counts._counter(TOKENIZER)
    assert counter.in_pieces and counter.count(text) == counter._encoded(text)


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_matches_a_plain_version(spark, docs):
    target = [made_up()[3][1][:400], None, "one two three", "one two"]
    rows = [(r.doc_id, *plain_features(r.text)) for r in docs.collect()]
    source, wanted = Counter(b for *_, own in rows for b in own), Counter(b for t in target for b in plain_features(t)[1])
    every, aimed = sum(source.values()), sum(wanted.values())
    gain = [floor(1000 * log((wanted[b] + 1) * (every + 10_000) / ((source[b] + 1) * (aimed + 10_000)))) for b in range(10_000)]
    scored = []
    for doc, words, own in rows:
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        scored.append((doc, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), words))
    long = sorted((row for row in scored if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = {row[0]: place for place, row in enumerate(long[: 25 * len(long) // 100], 1)}
    expected = Counter((*row[:4], drawn.get(row[0])) for row in scored)
    found = resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, found.collect())) == expected and len(drawn) > 10


def test_resampling_without_documents_or_target(docs):
    nothing = docs.limit(0)
    assert resampling.resampled(nothing, docs).collect() == []
    assert resampling.resampled(docs, nothing).filter("rank is not null").count() > 10


def plain_failures(rows):
    first = {}
    for doc, text, _ in rows:
        first[text] = min(first.get(text, float("inf")), float("inf") if doc is None else doc)
    for doc, text, part in rows:
        words = [w.decode() for w in text.encode().split()]
        yield part, doc, "".join(name for name, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": (float("inf") if doc is None else doc) > first[text],
        }.items() if failed)


def test_filter_audit_matches_applying_the_filters_in_every_order(spark, docs):
    marks = {i: (i % 2, i % 5 == 0) for i in [*range(0, 110, 3), *range(300, 320)]}
    labels = spark.createDataFrame([(i, a, int(b)) for i, (a, b) in marks.items()] + [(None, 1, 1), (0, None, 0)], "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.text or "", r.source or "") for r in docs.collect()]
    failures = list(plain_failures(rows))
    expected = []
    for part in {p for *_, p in rows}:
        own, removed = [(doc, fails) for p, doc, fails in failures if p == part], Counter()
        out = []
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [doc for doc, fails in left if name in fails]
                left = [row for row in left if name not in row[1]]
                removed[name] += len(gone)
                good, toxic = (sum(int(marks.get(doc, (0, 0))[i]) for doc in gone) for i in (0, 1))
                failing = sum(name in fails for _, fails in own)
                alone = sum(fails == name for _, fails in own)
                out.append((part, order, step, len(left), len(gone), failing - len(gone), alone, good, toxic, name))
        expected += [(*row[:-1], removed[row[-1]]) for row in out]
    found = [tuple(r) for r in filter_audit.filter_interactions(docs, labels).collect()]
    assert sorted(found) == sorted(expected) and len(found) == 600 * len({p for *_, p in rows})
    assert any(row[6] for row in found) and any(row[7] for row in found) and any(row[8] for row in found)


def test_filter_audit_of_an_empty_table(docs, spark):
    assert filter_audit.filter_interactions(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
