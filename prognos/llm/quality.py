"""Rules that tell poor texts from good ones, learned from labelled statistics.

Every text is described by a few counts. Sequential covering learns an ordered list of conjunctions of thresholds on
their ratios: it grows a rule on two thirds of the labelled rows, prunes it on the rest, sets aside what the rule covers
and goes on. The list becomes one Spark conditional expression, so both the statistics and the verdict are plain column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf, log, nextafter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.llm.storage import free_name, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims", "n_lines")
RATIOS = ("symbol_share", "repeat_share", "dup_line_share", "capital_share", "exclaim_share", "word_length")


@dataclass(frozen=True)
class Condition:
    """`name` is at least (or, if not `above`, below) `cut`."""

    name: str
    above: bool
    cut: float

    def column(self, stats: str = "") -> Column:
        value = F.col(f"{stats}{self.name}")
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Condition, ...]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct column `stats` of the counts of each whole text (see COUNTS); a null text counts as empty.

    Words are runs of anything but ASCII white space. `n_dup_lines` counts lines with a word that equal an earlier line,
    `n_repeat_words` the words within 3-word windows that occur at least twice in the text. Windows are compared by
    64-bit hashes. `docs` must not have a column `stats`. The counts leave through explode(), which later filters don't
    pass, so they are worked out once a row however often they are used.
    """
    own = {k: free_name(docs, k) for k in ("whole", "words", "lines", "windows")}
    whole, words, lines, windows = (F.col(own[k]) for k in ("whole", "words", "lines", "windows"))
    hashed = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")),
    )
    twice = F.filter(
        windows,
        lambda x, i: F.coalesce(x["h"] == F.get(windows, i - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(windows, i + 1)["h"], F.lit(False)),
    )
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    stats = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(whole, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        _count_of(whole, CAPITALS).cast("long").alias("n_capitals"),
        _count_of(whole, "!").cast("long").alias("n_exclaims"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    return (
        docs.withColumn(own["whole"], F.coalesce(F.col(text), F.lit("")))
        .withColumn(own["words"], F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""))
        .withColumn(own["lines"], F.filter(F.split(whole, "\n"), lambda x: F.translate(x, SPACES, "") != ""))
        .withColumn(own["windows"], F.sort_array(hashed))
        .select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.array(stats)).alias("stats"))
    )


def base_failed(stats: str = "stats.") -> Column:
    """Texts under 50 words, or with over half of their words in repeated windows."""
    n_words, repeated = F.col(f"{stats}n_words"), F.col(f"{stats}n_repeat_words")
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def ratios(stats: str = "stats.") -> list[Column]:
    """What the rules compare: the counts as shares, 0 for a text without words."""
    def share(part: str, of: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{stats}{part}").cast("double"), F.col(f"{stats}{of}")), F.lit(0.0))

    pairs = (
        ("n_symbols", "word_chars"), ("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"),
        ("n_capitals", "word_chars"), ("n_exclaims", "word_chars"), ("word_chars", "n_words"),
    )
    return [share(*pair).alias(name) for pair, name in zip(pairs, RATIOS, strict=True)]


def _cuts(labelled: DataFrame, steps: int) -> dict[str, list[float]]:
    """Thresholds for each ratio: the smallest and largest value and `steps` quantiles of the poor rows, and of the good.

    Each class has quantiles of its own, so that few poor rows among many good ones still lie on both sides of some
    threshold. The next number after each value is a threshold too, which puts rows equal to it on the other side.
    """
    at = [i / (steps + 1) for i in range(steps + 2)]
    found = labelled.groupBy("poor").agg(*[F.percentile_approx(name, at, 10_000).alias(name) for name in RATIOS]).collect()
    values = {name: {x for row in found for x in row[name]} for name in RATIOS}
    return {name: sorted(own | {nextafter(x, inf) for x in own}) for name, own in values.items()}


def _gain(p: float, n: float, p0: float, n0: float) -> float:
    """How much surer, in nats over all poor rows covered, a narrowed rule is than the one before."""
    return p * (log((p + 1e-9) / (p + n + 1e-9)) - log((p0 + 1e-9) / (p0 + n0 + 1e-9)))


def learn_rules(
    labelled: DataFrame, steps: int = 48, most_conditions: int = 3, most_rules: int = 8, least_precision: float = 0.8
) -> list[Rule]:
    """Learn the decision list from `poor` (1 or 0) and the columns of `ratios`; rows without a label are left out.

    Rows are first summed up by which thresholds they pass, so each later pass reads one row per combination, and what
    reaches the driver are counts by threshold. A rule is kept if, on the rows held back for pruning, at least
    `least_precision` of what it covers is poor. Without poor rows, or with none that a rule tells apart, the list is
    empty.
    """
    labelled = labelled.filter("poor is not null")
    cuts = _cuts(labelled, steps)

    def passed(name: str) -> Column:
        offered = F.array(*map(F.lit, cuts[name])).cast("array<double>")
        return F.size(F.filter(offered, lambda cut: cut <= F.col(name))).alias(name)

    bins = [passed(name) for name in RATIOS]
    held_back = (F.pmod(F.xxhash64(*RATIOS, "row_hash"), F.lit(3)) == 0).alias("held_back")
    cells = stored(
        labelled.select(*bins, held_back, "poor").groupBy(*RATIOS, "held_back").agg(
            F.sum("poor").alias("p"), F.sum(1 - F.col("poor")).alias("n")
        ),
        "rule-cells",
    )

    def covers(rule: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for name, above, step in rule:
            out = out & ((F.col(name) >= step) if above else (F.col(name) < step))
        return out

    rules: list[list[tuple[str, bool, int]]] = []
    left = F.lit(True)
    while len(rules) < most_rules:
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < most_conditions:
            by_bin = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).alias("bin")) for k in RATIOS]))
            inside = cells.filter(left & covers(rule) & ~F.col("held_back")).select("p", "n", by_bin.alias("at"))
            counts: dict[str, dict[int, tuple[int, int]]] = {}
            for name, step, p, n in inside.groupBy("at.name", "at.bin").agg(F.sum("p"), F.sum("n")).collect():
                counts.setdefault(name, {})[step] = (p, n)
            if not counts:
                break
            p0, n0 = (sum(x[i] for x in counts[RATIOS[0]].values()) for i in (0, 1))
            offers = [(0.0, "", True, 0)]
            for name, found in counts.items():
                for step in range(1, len(cuts[name]) + 1):
                    p, n = (sum(x[i] for b, x in found.items() if b >= step) for i in (0, 1))
                    offers += [(_gain(p, n, p0, n0), name, True, step), (_gain(p0 - p, n0 - n, p0, n0), name, False, step)]
            gain, *condition = max(offers)
            if gain <= 1e-6:
                break
            rule.append(tuple(condition))
        if not rule:
            break
        lengths = range(1, len(rule) + 1)
        held = cells.filter(left & F.col("held_back")).agg(
            *[F.sum(F.when(covers(rule[:k]), F.col(c))) for k in lengths for c in ("p", "n")]
        ).first()
        worth = [((held[2 * k] or 0), (held[2 * k + 1] or 0)) for k in range(len(rule))]
        best = max(lengths, key=lambda k: ((worth[k - 1][0] - worth[k - 1][1]) / max(1, sum(worth[k - 1])), -k))
        p, n = worth[best - 1]
        if p < least_precision * max(1, p + n):
            break
        rules.append(rule[:best])
        left = left & ~covers(rule[:best])
    return [tuple(Condition(name, above, cuts[name][step - 1]) for name, above, step in rule) for rule in rules]


def rule_number(rules: list[Rule], stats: str = "") -> Column:
    """The number of the first rule that covers a row, from 1; 0 if none does."""
    out = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        covered = F.lit(True)
        for condition in rule:
            covered = covered & condition.column(stats)
        out = F.when(covered, F.lit(number)).otherwise(out)
    return out


def _learned_from(counted: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from (doc_id, stats) and labels (doc_id, quality); a doc_id with several labels takes the mean, halves up."""
    quality = labels.groupBy("doc_id").agg((F.avg("quality") < 0.5).cast("int").alias("poor"))
    rows = counted.join(quality, "doc_id").filter(~base_failed())
    return learn_rules(rows.select(*ratios(), F.xxhash64("doc_id").alias("row_hash"), "poor"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept, rule): the verdict on every row's whole text, repeated rows included.

    `rule` is the number of the rule that rejected the text, 0 without one.
    """
    counted = stored(with_counts(docs.select("doc_id", "text")).select("doc_id", "stats"), "text-counts")
    rule = rule_number(_learned_from(counted, labels), "ratios.")
    judged = counted.withColumn("ratios", F.struct(*ratios())).withColumn("rule", rule)
    return judged.select(
        "doc_id",
        *[f"stats.{name}" for name in COUNTS[:5]],
        base_failed().alias("base_failed"),
        (~base_failed() & (F.col("rule") == 0)).alias("kept"),
        "rule",
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that the base limits and the learned rules keep, unchanged and with all their columns."""
    known = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    counted = stored(with_counts(known.select("doc_id", "text")).select("doc_id", "stats"), "text-counts")
    rule = rule_number(_learned_from(counted, labels), "ratios.")
    row = free_name(docs, "row")
    judged = with_counts(docs.select(F.struct("*").alias(row), F.col("text").alias("text")))
    judged = judged.withColumn("ratios", F.struct(*ratios())).filter(~base_failed() & (rule == 0))
    return judged.select(f"{row}.*")
