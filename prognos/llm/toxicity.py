"""Toxic words in texts, tagged by a linear-chain conditional random field with the labels "plain" and "toxic".

Only whole texts carry a label, so words are labelled from them first: a word is toxic in a toxic text if it has a
feature (itself, or its first or last letters) that is far more frequent in toxic texts than chance allows. The field then learns
how much each feature and the neighbouring word count. Its marginals give the offending words and the text's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest
from math import exp, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AFFIXES = (4, 5, 6)
#: Words per training sequence.
WINDOW = 64
#: Words whose weights a task remembers.
REMEMBERED = 200_000
THRESHOLD = 0.3


def word_features(word: str) -> tuple[str, ...]:
    """The word in lower case without surrounding punctuation, and its beginnings and endings."""
    letters = word.lower()
    if not letters.isalpha():
        letters = letters.strip(".,;:!?\"'()[]{}<>*#$%&|+-_=/\\~`@^")
    if len(letters) < 3:
        return ()
    sizes = [n for n in AFFIXES if n < len(letters)]
    return (f"={letters}", *(f"{letters[:n]}-" for n in sizes), *(f"-{letters[-n:]}" for n in sizes))


@dataclass
class ToxicityModel:
    """Log weights: of features for "toxic", and of each step between labels. `base` and `top`: scores without and with a
    toxic word, the shares of toxic labels among such texts."""

    weights: dict[str, float]
    bias: float
    steps: tuple[float, float, float, float]
    base: float
    top: float
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def evidence(self, word: str) -> float:
        """The summed weight of a word's features; 0 if it has none that are known."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            found = self.seen[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return found

    def marginals(self, words: list[str]) -> list[tuple[int, float]]:
        """(index, probability of "toxic") of every word with evidence, by the forward-backward algorithm.

        Messages are kept as odds. Along words without evidence they settle, and are followed only until then.
        """
        evidence = self.evidence
        at = [(i, x) for i, x in enumerate(map(evidence, words)) if x]
        if not at:
            return []
        pp, pt, tp, tt = map(exp, self.steps)
        plain = exp(self.bias)

        def ahead(odds: float, own: float) -> float:
            return own * (pt + odds * tt) / (pp + odds * tp)

        def back(odds: float, own: float) -> float:
            return (tp + tt * own * odds) / (pp + pt * own * odds)

        def along(odds: float, gap: int, step) -> float:
            for _ in range(gap):
                odds, last = step(odds, plain), odds
                if abs(odds - last) <= 1e-14 * last:
                    break
            return odds

        own = [exp(min(50.0, self.bias + x)) for _, x in at]
        forward, odds, last = [], None, -1
        for (i, _), e in zip(at, own, strict=True):
            if odds is None:
                odds = e if i == 0 else ahead(along(plain, i - 1, ahead), e)
            else:
                odds = ahead(along(odds, i - last - 1, ahead), e)
            forward.append(odds)
            last = i
        out, odds, later = [], 1.0, len(words)
        for (i, _), e, f in zip(reversed(at), reversed(own), reversed(forward), strict=True):
            odds = along(odds, later - i - 1, back)
            joint = f * odds
            out.append((i, joint / (1 + joint)))
            odds, later = back(odds, e), i
        return out[::-1]

    def score(self, text: str | None) -> float:
        """How likely the text is labelled toxic: the chance that any word is toxic, between `base` and `top`."""
        none = 1.0
        for _, p in self.marginals((text or "").split()):
            none *= 1 - p
        return self.base + (self.top - self.base) * (1 - none)

    def spans(self, text: str | None) -> list[tuple[int, int]]:
        """(start, end) in characters of the words that are toxic rather than plain."""
        words = (text or "").split()
        toxic = {i for i, p in self.marginals(words) if p > 0.5}
        out, at = [], 0
        for i, word in enumerate(words) if toxic else ():
            at = text.index(word, at)
            if i in toxic:
                out.append((at, at + len(word)))
            at += len(word)
        return out


def _unlike(rows: list[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """The texts without copies and near copies, which would make any of their words look telling."""
    seen: set[int] = set()
    for text, toxic in rows:
        words = text.split()
        runs = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        own = set(nsmallest(3, map(xxhash.xxh3_64_intdigest, runs)))
        if not own & seen:
            yield text, toxic
        seen |= own


def _features_of(text: str) -> set[str]:
    return {f for word in set(text.split()) for f in word_features(word)}


def _telling(texts: list[tuple[str, int]]) -> dict[str, float]:
    """Features at least ten times as frequent in toxic texts, with how far beyond chance: 1 is sure, less is weaker.

    Only features of at least three toxic texts are counted in the others, which keeps the counts small.
    """
    toxic_hits = Counter(f for text, toxic in texts if toxic for f in _features_of(text))
    tried, n_toxic = len(toxic_hits), sum(toxic for _, toxic in texts)
    toxic_hits = {f: n for f, n in toxic_hits.items() if n >= 3}
    if n_toxic in (0, len(texts)):
        return {}
    others: Counter = Counter()
    for text, toxic in texts:
        if not toxic:
            others.update(_features_of(text) & toxic_hits.keys())
    expected, out, sure = n_toxic / len(texts), {}, log(100 * (tried + 1))
    for name, hits in toxic_hits.items():
        other = others[name]
        if hits * (len(texts) - n_toxic) < 10 * other * n_toxic:
            continue
        share = hits / (hits + other)
        beyond = hits * log(share / expected) + (other * log((1 - share) / (1 - expected)) if other else 0.0)
        if beyond >= 0.5 * sure:
            out[name] = beyond / sure
    return out


def _fit_field(windows: Counter, n_features: int, rounds: int = 40) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights, bias and steps by gradient ascent on the regularised likelihood of counted windows.

    A window is a tuple of (position, feature numbers, label) for its words with features; all others are plain.
    """
    keys = list(windows)
    times = np.array([windows[k] for k in keys], float)
    rows, cols, features, labels = [], [], [], np.zeros((len(keys), WINDOW), int)
    for r, key in enumerate(keys):
        for at, own, label in key:
            labels[r, at] = label
            for f in own:
                rows.append(r), cols.append(at), features.append(f)
    rows, cols, features = (np.array(x, int) for x in (rows, cols, features))
    theta = np.zeros(n_features + 5)  # the weights, the bias, then the steps plain-plain, plain-toxic, toxic-plain, toxic-toxic
    theta[n_features] = -2.0
    seen = np.zeros_like(theta)
    np.add.at(seen, features, times[rows] * labels[rows, cols])
    seen[n_features] = (times[:, None] * labels).sum()
    pairs = 2 * labels[:, :-1] + labels[:, 1:]
    seen[n_features + 1 :] = [(times[:, None] * (pairs == k)).sum() for k in range(4)]
    total, memory = times.sum() * WINDOW, np.full_like(theta, 1e-8)
    for _ in range(rounds):
        toxic = np.full(labels.shape, theta[n_features])
        np.add.at(toxic, (rows, cols), theta[features])
        own = np.stack([np.ones_like(toxic), np.exp(np.clip(toxic, -50, 50))], axis=2)
        own /= own.sum(axis=2, keepdims=True)
        step = np.exp(theta[n_features + 1 :]).reshape(2, 2)
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, WINDOW):
            ahead[:, t] = (ahead[:, t - 1] @ step) * own[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(WINDOW - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ step.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        p = ahead * back
        p = p[:, :, 1] / p.sum(axis=2)
        joint = ahead[:, :-1, :, None] * step * (own * back)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        gradient = seen.copy()
        np.add.at(gradient, features, -times[rows] * p[rows, cols])
        gradient[n_features] -= (times[:, None] * p).sum()
        gradient[n_features + 1 :] -= np.einsum("r,rtij->ij", times, joint).ravel()
        gradient -= 0.1 * theta
        gradient /= total
        memory += gradient**2
        theta += 0.5 * gradient / np.sqrt(memory)
    return theta[:n_features], float(theta[n_features]), theta[n_features + 1 :]


def fit_toxicity(rows: list[tuple[str, int]]) -> ToxicityModel:
    """Learn from (text, 1 or 0). Without toxic texts, or without telling words, every text scores their share."""
    texts = list(_unlike([(text or "", int(toxic)) for text, toxic in rows]))
    share = sum(toxic for _, toxic in texts) / max(1, len(texts))
    telling = _telling(texts)
    if not telling:
        return ToxicityModel({}, 0.0, (0.0,) * 4, share, share)
    number = {name: i for i, name in enumerate(telling)}
    windows: Counter = Counter()
    known: dict[str, tuple[tuple[int, ...], int]] = {}
    for text, toxic in texts:
        words = text.split()
        for at in range(0, max(1, len(words)), WINDOW):
            key = []
            for i, w in enumerate(words[at : at + WINDOW]):
                if w not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    own = [f for f in word_features(w) if f in telling]
                    known[w] = tuple(number[f] for f in own), int(any(telling[f] >= 1 for f in own))
                if known[w][0]:
                    key.append((i, known[w][0], known[w][1] * toxic))
            windows[tuple(key)] += 1
    weights, bias, steps = _fit_field(windows, len(number))
    model = ToxicityModel(dict(zip(number, weights.tolist(), strict=True)), bias, tuple(steps.tolist()), 0.0, 1.0)
    groups = {True: [1, 2], False: [0, 1]}  # toxic texts and all, with one more of each kind's own label
    for text, toxic in texts:
        found = any(p > 0.5 for _, p in model.marginals(text.split()))
        groups[found][0] += toxic
        groups[found][1] += 1
    model.base, model.top = groups[False][0] / groups[False][1], groups[True][0] / groups[True][1]
    model.seen.clear()
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6_000) -> ToxicityModel:
    """Fit on the texts of at most `sample_rows` labels (doc_id, toxic), chosen by hash; null labels are left out."""
    chosen = (
        labels.filter("toxic is not null and doc_id is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id"), "text").limit(sample_rows).select("text", "toxic")
    return fit_toxicity([tuple(row) for row in rows.collect()])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(x) for x in batch], dtype=float)

    return scores(text)


def toxic_spans(text: Column, model: ToxicityModel) -> Column:
    """The places of toxic words in each text, as an array of (start, end) in characters from 0."""

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"start": a, "end": b} for a, b in model.spans(x)] for x in batch], dtype=object)

    return spans(text)


def toxicity_report(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted, spans) for every row, learned from the labels that `held_out` doesn't mark.

    `spans` has the places of toxic words in texts predicted as toxic (see `toxic_spans`), and is empty for all others. A null
    text scores as an empty one. Repeated rows get a row each; an empty table gives none.
    """
    model = learn_toxicity(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", "text", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    scored = scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    spans = toxic_spans(F.when(F.col("predicted") == 1, F.col("text")), model)
    return scored.select("doc_id", "held_out", "score", "predicted", spans.alias("spans"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that score under the threshold, unchanged."""
    return docs.filter(toxicity(F.col("text"), learn_toxicity(docs, labels)) < THRESHOLD)
