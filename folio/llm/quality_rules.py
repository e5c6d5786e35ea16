"""Quality rules that people can read, learned from labelled documents.

Statistics of each text are computed as column expressions. Sequential
covering then learns a decision list from labelled rows of these statistics:
a rule is a conjunction of thresholds, grown on one part of the rows as long
as it gets purer, pruned on the other, and the documents it covers are set
aside before the next rule. The list is applied as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import packed
from .training import drawn

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 3
# Labelled rows that the rules are learned from at most.
SAMPLE_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 4
THRESHOLDS = 32
# A rule must be right about this share of the rows it was not grown on.
LEAST_PRECISION = 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]


def _without(characters: str) -> Column:
    return F.length(F.translate("text", characters, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and counts over every whole text; a NULL text has no words.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words inside a three-word window that the text
    holds twice or more; ``n_capitals``, letters A-Z.

    Repeated windows are neighbours once the window hashes are sorted. Each
    hash gives up its last bits to the window's position, so the sorted
    numbers say where repeats may be, in time that hardly grows faster than
    the text. The whole hashes of these windows then tell which are repeats.
    """
    words = F.filter(F.split(F.translate("text", BLANKS, " " * len(BLANKS)), " "), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    texts = packed(docs, id_col, text_col, []).select(
        "id", "text", words.alias("words"), lines.alias("lines"))
    counted = texts.select(
        "id", F.size("words").cast("long").alias("n_words"), _without(BLANKS).cast("long").alias("word_chars"),
        (F.length("text") - _without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.length("text") - _without(CAPITALS)).cast("long").alias("n_capitals"),
        (F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words")))) - 1).alias("low_bits"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.slice("words", 1, F.size("words") - WINDOW + 1),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))
    placed = counted.select("*", F.bitwise_not("low_bits").alias("high_bits")).select("*", F.sort_array(
        F.transform("windows", lambda h, i: h.bitwiseAND(F.col("high_bits")).bitwiseOR(i.cast("long")))).alias("sorted"))
    # Two numbers with equal upper bits differ by no more than the lower bits can hold.
    near = lambda a, b: F.coalesce(a.bitwiseXOR(b) <= F.col("low_bits"), F.lit(False)) & F.coalesce(
        a.bitwiseXOR(b) >= 0, F.lit(False))
    others = [c for c in COUNTS if c != "n_repeat_words"]
    likely = placed.select("id", *others, "windows", F.transform(
        F.filter("sorted", lambda x, i: near(x, F.get("sorted", i + 1)) | (
            (i > 0) & near(x, F.get("sorted", F.greatest(i - 1, F.lit(0)))))),
        lambda x: x.bitwiseAND(F.col("low_bits")).cast("int")).alias("likely"))
    hashed = likely.select("id", *others, F.sort_array(F.transform(
        "likely", lambda i: F.struct(F.get("windows", i).alias("h"), i.cast("long").alias("i")))).alias("hashed"))
    same = lambda x, i: F.coalesce(x["h"] == F.get("hashed", i)["h"], F.lit(False))
    repeated = hashed.select("id", *others, F.sort_array(F.transform(
        F.filter("hashed", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0))))),
        lambda x: x["i"])).alias("at"))
    fresh = F.transform("at", lambda x, i: F.when(i == 0, F.lit(WINDOW).cast("long")).otherwise(
        F.least(F.lit(WINDOW).cast("long"), x - F.get("at", F.greatest(i - 1, F.lit(0))))))
    covered = F.coalesce(F.aggregate(fresh, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
    return repeated.select("id", *[covered.alias(c) if c == "n_repeat_words" else F.col(c) for c in COUNTS])


def measures() -> dict[str, Column]:
    """What the rules may put a threshold on: shares, so that long and short texts compare."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "capitals_per_character": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.measure]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        column = measures()[self.measure]
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], count: int) -> np.ndarray:
    held = np.ones(count, bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    held = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (held & ~bad).any():
        before = np.log2(bad[held].mean())
        best, gain = None, 1e-9
        for name, column in values.items():
            for threshold in np.unique(np.quantile(column[held], np.linspace(0, 1, THRESHOLDS + 1)[:-1])):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    now = held & condition.holds(values)
                    hits = (now & bad).sum()
                    if hits and (found := hits * (np.log2(hits / now.sum()) - before)) > gain:
                        best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        held &= best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The shortest beginning of the rule that is worth most on other rows, and its precision there."""
    best, worth, precision = rule, -2.0, 0.0
    for length in range(1, len(rule) + 1):
        held = _covered(rule[:length], values, len(bad))
        if held.any() and (now := 2 * bad[held].mean() - 1) > worth + 1e-9:
            best, worth, precision = rule[:length], now, bad[held].mean()
    return best, precision


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 11) -> list[Rule]:
    """An ordered list of rules that reject; what no rule covers is accepted."""
    rules: list[Rule] = []
    grown = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    part = lambda rows: ({name: column[rows] for name, column in values.items()}, bad[rows])
    while len(rules) < MAX_RULES and (bad & left & grown).any() and (left & ~grown).any():
        rule = _grow(*part(left & grown))
        if not rule:
            break
        rule, precision = _prune(rule, *part(left & ~grown))
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id") -> list[Rule]:
    """Learn from the statistics of labelled documents, at most ``SAMPLE_ROWS`` drawn by a hash of the id."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).filter("label IS NOT NULL")
    names = list(measures())
    rows = (drawn(statistics.join(known, "id"), SAMPLE_ROWS)
            .select("label", *[column.alias(name) for name, column in measures().items()]).collect())
    values = {name: np.array([r[name] for r in rows], np.float64) for name in names}
    return learn_rules(values, np.array([r["label"] == 0 for r in rows], bool))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: False at the first rule that holds, else True."""
    decision = None
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        decision = F.when(holds, False) if decision is None else decision.when(holds, False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                  label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the text statistics, ``base_failed`` and ``kept`` for every row of ``docs``.

    A text fails outright with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated windows. The learned
    rules judge the others.
    """
    statistics = materialize(text_statistics(docs, id_col, text_col), "text-statistics")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    passed = statistics.withColumn("base_failed", failed)
    rules = fit_rules(passed.filter("NOT base_failed"), labels, label, id_col)
    return passed.withColumn("kept", ~F.col("base_failed") & verdict(rules))
