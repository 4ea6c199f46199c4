"""Corpus operations against plain versions of what they compute, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from math import log
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from prognos.llm import chat, jobs, language, lm, mixing, neighbours, packing, quality, simhash, tokens, toxicity
from prognos.llm.storage import shared_folder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, words string, stats int"


def made_up(count: int = 60) -> list[tuple]:
    """Made-up documents, with copies, near copies, nulls, empty and long texts, and repeated rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeghiklmnorstuvé", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(55, 120))) + "\n"
        rows.append((i, text, "xx", f"s{i % 3 if i % 2 else 0}", len(text), "w", 1))
    copy, long = rows[0][1], " ".join(rng.choices(vocabulary, k=20_000))
    odd = [(100, copy), (101, copy.replace("\n", " zu\n")), (102, None), (103, ""), (104, "  \n "), (105, long), (None, "one"), (3, rows[3][1])]
    return rows + [(i, t, None, None, None, None, None) for i, t in odd]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(None, None, None)], "doc_id long, quality int, toxic int")


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_machine_local_folder_is_refused_on_a_cluster():
    """A stand-in for a session on a cluster with Spark's default settings."""
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
                              sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="share"):
        shared_folder(cluster)
    settings["spark.checkpoint.dir"] = "hdfs://store/shared/"
    assert shared_folder(cluster) == "hdfs://store/shared"


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i, own in enumerate(group) if own == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((doc, f"{bits:016x}", least[g]) for (doc, bits), g in zip(rows, group, strict=True))
    assert Counter(map(tuple, simhash.near_duplicate_report(docs).collect())) == expected
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_probes_find_every_pair_within_the_distance(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(200)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in list(values)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"))
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert {tuple(r) for r in found.collect()} == expected and expected


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_text_counts_match_plain_ones(spark):
    texts = [None, "", " \n\t", "a b c a b c x", "é# <b>|\x0b\x1c\n\n x \n x \nx", "a a a a a", "one\ntwo\none\n one", "q " * 5000]
    rows = quality.with_counts(spark.createDataFrame([(t,) for t in texts], "text string")).select("text", "stats.*")
    for row in rows.collect():
        assert tuple(row)[1:6] == plain_counts(row.text), row.text


def test_rules_reject_what_labels_call_poor(spark):
    good = [(i, r[1]) for i, r in enumerate(made_up(120)[:120])]
    poor = [(i + 1000, t.replace(" ", "### ")) for i, t in good]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    report = quality.quality_report(docs, labels)
    assert report.filter("kept <> (doc_id < 1000)").count() == 0
    assert quality.good_documents(docs, labels).count() == 120
    none = quality.quality_report(docs, labels.limit(0))
    assert none.filter("kept = base_failed").count() == 0


def test_rules_find_few_poor_rows_among_many_good_ones(spark):
    rng = random.Random(6)
    rows = [(0.0, 0.0, 0.0, rng.random() / 9, 0.0, rng.uniform(4, 7), i, 0) for i in range(3000)]
    rows += [(0.1, 0.0, 0.0, rng.random() / 9, 0.0, rng.uniform(4, 7), i, 1) for i in range(3000, 3040)]
    labelled = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in quality.RATIOS) + ", row_hash long, poor int")
    number = quality.rule_number(quality.learn_rules(labelled))
    assert labelled.filter((number > 0) != (F.col("poor") == 1)).isEmpty()


def test_field_marginals_match_all_labelings():
    model = toxicity.ToxicityModel({"=bad": 3.0, "=odd": 1.0}, -2.0, (0.4, -0.3, -0.2, 0.5), 0.0, 1.0)
    words = "so bad and odd bad it is bad".split()
    weight = [0.0] * len(words)
    total = 0.0
    for state in range(1 << len(words)):
        y = [state >> i & 1 for i in range(len(words))]
        score = sum((model.bias + model.evidence(w)) * v for w, v in zip(words, y, strict=True))
        score += sum(model.steps[2 * a + b] for a, b in zip(y, y[1:], strict=False))
        total += np.exp(score)
        weight = [x + np.exp(score) * v for x, v in zip(weight, y, strict=True)]
    for i, p in model.marginals(words):
        assert p == pytest.approx(weight[i] / total, rel=1e-9)


def test_toxic_texts_are_found_and_located(spark):
    """The insult is made up for the test."""
    clean = [(i, r[1], 0) for i, r in enumerate(made_up(300)[:300])]
    toxic = [(i + 1000, t.replace(" ", " Grobzuk, ", 2), 1) for i, t, _ in clean[:100]]
    rng = random.Random(2)
    toxic = [(i, " ".join(rng.sample(t.split(), len(t.split()))), y) for i, t, y in toxic]
    rows = clean + toxic
    model = toxicity.fit_toxicity([(t, y) for i, t, y in rows if i % 4])
    assert all((model.score(t) >= toxicity.THRESHOLD) == y for i, t, y in rows if i % 4 == 0)
    assert model.spans("You grobzuk there") == [(4, 11)]
    assert 0 <= model.score(None) == model.score("") < toxicity.THRESHOLD
    assert toxicity.fit_toxicity([]).score("x") == 0

    odd = [(5000, None, 0), (5001, "", 0), (rows[-1][0], rows[-1][1], 1)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows + odd], "doc_id long, text string, spans string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    report = toxicity.toxicity_report(docs, labels, held_out=F.col("doc_id") % 4 == 0)
    texts = {i: t or "" for i, t, _ in rows + odd}
    named = {(r.doc_id, tuple(texts[r.doc_id][a:b].strip(",.").lower() for a, b in r.spans)) for r in report.collect()}
    assert named == {(i, ("grobzuk",) * 2 if y else ()) for i, _, y in rows + odd} and report.count() == len(rows + odd)
    assert toxicity.toxicity_report(docs.limit(0), labels, F.lit(False)).collect() == []


def test_blocks_keep_every_stream_within_a_block_of_its_exact_weight():
    rng = random.Random(3)
    for _ in range(20):
        shares = [rng.randint(1, 60) for _ in range(rng.randint(1, 9))]
        used = Counter()
        for slot, (stream, _, _) in enumerate(mixing.dealt_blocks(shares, shares, 1), 1):
            used[stream] += 1
            assert all(abs(used[s] - slot * q / sum(shares)) < 1 for s, q in enumerate(shares))
    rows = [400_000, *[40_000] * 19]
    weights = [n**0.5 for n in rows]
    used = Counter()
    for stream, _, position in mixing.dealt_blocks(rows, weights, 16):
        if position > 700_000:  # the small sources run out later
            break
        assert abs(used[stream] - position * weights[stream] / sum(weights)) < 16
        used[stream] += 16


def test_mixing_numbers_every_row_once(docs):
    for block_rows in (1, 4, 16):
        mixed = mixing.mixed(docs, block_rows=block_rows)
        assert sorted(r.mix_position for r in mixed.select("mix_position").collect()) == list(range(docs.count()))
        assert mixed.drop("mix_position").exceptAll(docs).isEmpty()
    given = mixing.with_mix_position(docs, "at", {"s0": 3, "s1": 1}, 1).filter("at < 8")
    assert given.count() == 8
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_every_source_keeps_its_own_weight(spark):
    rows = [(i, f"t{i}", f"s{i % 100}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {f"s{i}": 1.0 if i < 90 else 5.0 for i in range(100)}
    first = mixing.with_mix_position(docs, "at", weights, 1).filter("at < 280").groupBy("source").count().collect()
    assert len(first) == 100
    assert all(abs(r["count"] - 2 * weights[r.source]) < 1 for r in first)


def test_packing_takes_the_tightest_sequence_without_conflict():
    places = packing.best_fit([6, 5, 4, 4, 1], list("abcdb"), [1, 2, 3, 3, 4], 10, 1)
    assert places == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0)]


def plain_best_fit(sizes, sources, clusters, capacity, most):
    """The same rule over plain lists, looking at every sequence for every text."""
    held, out = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = []
        for n, own in enumerate(held):
            room = capacity - sum(sizes[j] for j in own)
            copies = clusters[i] is not None and any(clusters[j] == clusters[i] for j in own)
            crowded = sources[i] is not None and sum(sources[j] == sources[i] for j in own) >= most
            if room >= sizes[i] and not copies and not crowded:
                fits.append((room, n))
        if not fits:
            held.append([])
        number = min(fits)[1] if fits else len(held) - 1
        out[i] = (number, sum(sizes[j] for j in held[number]))
        held[number].append(i)
    return [out[i] for i in range(len(sizes))]


def test_best_fit_equals_a_search_of_all_sequences():
    rng = random.Random(4)
    for most in (1, 2, 5):
        for _ in range(40):
            n = rng.randrange(60)
            sizes = [rng.randint(1, 30) for _ in range(n)]
            sources = [rng.choice(["a", "a", "b", "c", None]) for _ in range(n)]
            clusters = [rng.choice([None, *range(20)]) for _ in range(n)]
            assert packing.best_fit(sizes, sources, clusters, 30, most) == plain_best_fit(sizes, sources, clusters, 30, most)


@pytest.mark.parametrize("n_sources, longest, capacity", [(1, 4000, 32_768), (1, 300, 4096), (20, 300, 16_384), (20, 8000, 32_768)])
def test_sequences_are_full_however_few_sources_there_are(n_sources, longest, capacity):
    rng = np.random.default_rng(5)
    sizes = rng.integers(longest // 10, longest, 4096)
    sources, clusters = rng.integers(0, n_sources, 4096).tolist(), [i if i % 500 else 0 for i in range(4096)]
    places = packing.dense_fit(sizes, sources, clusters, capacity, 4)
    filled, held = np.bincount(places[:, 0], sizes), Counter(zip(places[:, 0].tolist(), clusters, strict=True))
    assert filled.max() <= capacity and filled.min() > 0
    assert max(held.values()) == 1
    assert sizes.sum() > 0.95 * capacity * len(filled)
    for number in range(0, len(filled), 7):
        own = np.flatnonzero(places[:, 0] == number)
        own = own[np.argsort(places[own, 1])]
        assert places[own, 1].tolist() == [0, *np.cumsum(sizes[own])[:-1].tolist()]


def test_source_limit_holds_where_sequences_fill_without_more():
    places = packing.dense_fit(np.array([50] * 40), list("aabb") * 10, [None] * 40, 100, 1)
    held = Counter(zip(places[:, 0].tolist(), list("aabb") * 10, strict=True))
    assert len(held) == 40 and max(held.values()) == 1


def test_near_copies_are_packed_apart(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    group = {r.doc_id: r.component_id for r in simhash.near_duplicate_report(docs.filter("length(text) > 0")).collect()}
    assert group[0] == group[100] == group[101]
    held = {}
    for r in jobs.packed_documents(spark, str(tmp_path)).filter("doc_id in (0, 100, 101)").collect():
        held.setdefault(r.sequence_id, []).append(r.doc_id)
    assert sorted(held.values()) == [[0], [100], [101]]


@pytest.mark.parametrize("near_copies", [False, True])
def test_packing_places_every_character_once(docs, near_copies):
    rows = packing.packed_sequences(docs, capacity=1000, most_per_source=2, near_copies=near_copies).collect()
    wanted = Counter()
    for r in docs.collect():
        wanted[r.doc_id] += len(r.text or "") + 1
    packed, held = Counter(), {}
    for r in rows:
        packed[r.doc_id] += r["size"]
        held.setdefault(r.sequence_id, []).append((r.offset, r["size"]))
    assert packed == wanted
    for parts in held.values():
        ends = np.cumsum([0] + [size for _, size in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 1000


def test_new_words_of_letters_and_marks_are_encoded_without_the_splitter(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, split = tokens.WordEncoder(path), []
    own = encoder._split
    monkeypatch.setattr(encoder, "_split", lambda text: split.append(text) or own(text))
    text = " ".join(f"{a}{b}{mark}" for a in ("Straße", "ÉTÉ", "ciÓn", "word") for b in tokens.LETTERS for mark in ("", ",", "###", "..."))
    text += " *** (x) e\u0301te\u0301 ΟΔΟΣ, don't."
    assert encoder.encode(text) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert sorted(split) == sorted([",", "###", "...", "***", "(x)", "e\u0301te\u0301", "ΟΔΟΣ,", "don't."])


def test_token_files_match_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    odd = "It's DON'T a1b22, x.y <|endoftext|>z ÀÉ é ß\x1cq   漢字 — ok..."
    assert tokens.WordEncoder(path).encode(odd) == own.encode(odd, add_special_tokens=False).ids
    found = sorted(tokens.tokenized(docs, path).collect(), key=lambda r: r.start)
    texts = Counter()
    for r in docs.collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids + [2]
        texts[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == texts
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)


def test_languages_match_exact_sets_of_4_grams(spark):
    """Made-up languages of very different size: each uses letters of its own half of the time."""
    rng, letters = random.Random(2), {"aa": "aeiou", "bb": "bcdfg", "cc": "éøßñü", "dd": "日本語漢字"}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(letters[lang] + "lmnrst", k=6)) for _ in range(60))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa"] * 150 + ["bb"] * 30 + ["cc"] * 12 + ["dd"] * 12)]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "²½ 12!", "cc"), (903, text("cc"), None), (904, rows[0][1], "aa"), (None, text("bb"), "bb")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(3)
    found = language.language_report(docs, held_out=F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False))).collect()

    def grams(of: str) -> list[bytes]:
        raw = f"  {of.lower()}  ".encode()
        return [raw[i : i + 4] for i in range(len(raw) - 3)]

    counts = {lang: Counter() for lang in letters}
    for own, lang in {(t, lang) for i, t, lang in rows + odd if t and lang and (i is None or i % 3 != 1)}:
        counts[lang].update(grams(own))
    shares = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()}
    most = {g: max(own.get(g, 0) for own in shares.values()) for own in shares.values() for g in own}
    held = {lang: {g for g, share in own.items() if 3 * share >= most[g]} for lang, own in shares.items()}
    texts = Counter((i, t) for i, t, _ in rows + odd)
    exact = {(i, t): "und" if not t or t == "²½ 12!" else max(held, key=lambda x: sum(g in held[x] for g in grams(t))) for i, t in texts}
    assert Counter((r.doc_id, r.lang_pred) for r in found) == Counter((i, exact[i, t]) for i, t in texts.elements())
    right = [r.lang_pred == rows[r.doc_id][2] for r in found if r.held_out and r.doc_id < 900]
    assert all(right) and len(right) == 68 and all(0 <= r.score <= 1 for r in found)


def test_language_sample_is_bounded_and_keeps_rare_languages(spark):
    rows = [("common", f"text {i} " * 20) for i in range(2000)] + [("rare", "seldom used"), ("rare", "seldom used")]
    sample = language.sampled_texts(spark.createDataFrame(rows, "lang string, text string"), characters=20_000)
    sizes = {r.lang: (r.n, r.size) for r in sample.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("size")).collect()}
    assert sizes["rare"] == (1, 11) and 14_000 < sizes["common"][1] < 26_000


def test_language_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {tuple(r) for r in language.language_report(docs, F.lit(False)).collect()} == {(1, False, "und", 0.0), (2, False, "und", 0.0)}
    assert language.language_report(docs.limit(0), F.lit(False)).collect() == []


def test_conversations_read_back(spark):
    """Made-up turns with marks and escapes in their texts."""
    rows = [
        (1, 0, "system", "Be [kind] \\ </s>\n"), (1, 2, "assistant", "é </s>\n[user] hi"), (1, 1, "user", None),
        (2, 0, "assistant", ""), (2, 1, "assistant", "\\[x\\]<"), (None, None, None, "x"), (3, 0, "odd]role", "y"), (3, 0, "odd]role", "y"),
    ]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in formatted.collect():
        own = sorted((r for r in rows if r[0] == row.conv_id), key=lambda r: (r[1] or 0))
        assert chat.read_turns(row.formatted) == [(r[2] or "", r[3] or "") for r in own]
        said = [chat.restored(row.formatted[s.start : s.start + s.length]) for s in row.loss]
        assert said == [r[3] or "" for r in own if r[2] == "assistant"]


def test_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 8)) + rng.integers(0, 6, size=(1500, 1)) * 2
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, []), (2200, [0.0] * 8), (2300, [float("nan")] * 8), (2400, [None] * 8), (None, [1.0] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    hits = 0
    for query in range(0, 1500, 100):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.score for r in own] == pytest.approx([far[r.vec_id] for r in own], rel=1e-12)
        hits += len({r.vec_id for r in own} & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150


@pytest.mark.parametrize("size", [0, 1, 2, 5, 7, 9, 12, 20])
def test_neighbours_of_tiny_tables_are_complete(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 4))
    points[size // 2 :] = points[size // 2 : size // 2 + 1]  # the second half are copies
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, every=3).collect()
    expected = set()
    for query in range(0, size, 3):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        near = sorted((x for x in range(size) if x != query), key=lambda x: (far[x], x))[:10]
        expected |= {(query, rank, x) for rank, x in enumerate(near, 1)}
    assert {tuple(r)[:3] for r in found} == expected and len(found) == len(expected)


def test_clustered_vectors_take_few_probes(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16)) * 20
    points = centres[rng.integers(0, 40, size=4000)] + rng.normal(size=(4000, 16))
    rows = spark.createDataFrame([(p.tolist(),) for p in points], "embedding array<double>")
    (weights, _), probes = neighbours.learn_router(rows, sample_rows=2000, count=10, recall=0.95)
    assert weights.shape[1] >= 16 and probes <= weights.shape[1] // 4


def test_more_rows_are_probed_with_longer_keys():
    """With even, independent bits, the work per row grows far less than the number of rows."""
    def groups(rows):
        return simhash.cheapest_groups(np.full((64, 64), rows / 4) + np.eye(64) * rows / 4, rows, 3)

    assert [len(groups(10**n)) for n in (3, 5, 9)] == [3, 3, 2]
    assert sorted(b for group in groups(10**9) for b in group) == list(range(64))


@pytest.mark.parametrize("partition_bytes", [lm.PARTITION_BYTES, 3000])
def test_backoff_scores_match_plain_counts(spark, docs, partition_bytes):
    few = [(1, "a b a b c"), (2, "a b"), (3, None), (4, "c"), (5, "")]
    for rows in (few, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], []):
        words = [(i, (t or "").encode().lower().split()) for i, t in rows]
        pairs = Counter(p for _, w in words for p in zip([b"", *w], w, strict=False))
        single, before = Counter(w for _, own in words for w in own), Counter()
        for (a, _), n in pairs.items():
            before[a] += n
        expected = Counter()
        for i, own in words:
            scores = [
                log(pairs[p] / before[p[0]]) if pairs[p] > 1 else log(0.4 * single[p[1]] / single.total())
                for p in zip([b"", *own], own, strict=False)
            ]
            expected[i, len(own), round(float(np.mean(scores)), 9) if own else None] += 1
        found = lm.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"), partition_bytes).collect()
        assert Counter((r.doc_id, r.n_words, r.score if r.score is None else round(r.score, 9)) for r in found) == expected


def test_packing_follows_the_mixed_order_of_stored_files(spark, tmp_path):
    """The files differ in size, so they are read back in another order than they were written in."""
    rows = [(i, f"t{i} " * (1 + i % 7), f"s{i % 3 if i % 2 else 0}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    place = {r.doc_id: r.at for r in mixing.with_mix_position(docs, "at").collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    for i, part in enumerate((mixed.filter("doc_id % 5 = 0"), mixed.filter("doc_id % 5 > 0"))):
        part.coalesce(1).write.parquet(f"{tmp_path}/mixed/part={i}")
    stored = spark.read.parquet(f"{tmp_path}/mixed").drop("part")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline.packing, "packed_sequences", lambda docs: docs)
        found = [place[r.doc_id] for r in corpus_pipeline.pack(spark, stored, "").collect()]
    assert found == list(range(3000))


def test_pipeline_stages_keep_columns_and_accept_empty_tables(spark, docs, labels, tmp_path):
    folder = str(tmp_path)
    labels.write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
    for start in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, start, folder).columns == docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
