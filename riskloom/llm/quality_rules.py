"""Document quality by fixed rules and a learned list of threshold rules.

Statistics of each text (length, symbols, repeated lines and phrases) feed two
steps. Fixed rules reject texts that are too short or repeat themselves. A
decision list learned from labelled statistics rejects other poor texts:
sequential covering grows one conjunction of thresholds at a time on two thirds
of the sample, prunes it on the rest, removes what it covers and goes on while
rules stay precise. The result is an ordered Spark ``CASE WHEN`` that can be
printed, reviewed and run without Python.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.text import text_column, window_hashes, with_results, word_hashes

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_RULES = 12

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct", "n_lines")


def without(text: bytes, characters: bytes) -> int:
    """How many of ``characters`` the text holds."""
    return len(text) - len(text.translate(None, characters))


def repeated_words(hashes: np.ndarray, width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    if len(hashes) <= width:
        return 0
    windows = window_hashes(hashes, width)
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
    characters = b"".join(words)
    return (
        len(words),
        len(characters.decode("utf-8", "replace")),
        without(characters, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes(words)),
        without(characters, CAPITALS),
        len(set(words)),
        len(lines),
    )


def add_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``STATISTICS`` of each whole text (NULL: no words)."""
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_results(df, text_column(text, schema, lambda: lambda texts: map(text_statistics, texts), binary=True), STATISTICS)


# What rules may test: shares and means, so that a rule holds for texts of any length.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "distinct_words": ("n_distinct", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def test(self, features):
        """On a DataFrame's arrays or on Spark columns alike."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, features):
    return functools.reduce(operator.and_, [c.test(features) for c in rule])


def grow(x: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the condition of the largest information gain until only bad texts are covered."""
    rule, inside = [], np.ones(len(x), bool)
    while (~bad & inside).any() and len(rule) < 4:
        p, n = (bad & inside).sum(), (~bad & inside).sum()
        best = (0.0, None)
        for f in x:
            for t in np.unique(np.quantile(x[f][inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    c = Condition(f, above, float(t))
                    covered = inside & c.test(x)
                    pc, nc = (bad & covered).sum(), (~bad & covered).sum()
                    if pc >= MIN_COVERED:
                        gain = pc * (np.log2(pc / (pc + nc)) - np.log2(p / (p + n)))
                        best = max(best, (gain, c), key=lambda b: b[0])
        if best[1] is None or best[0] < 1:
            break
        rule.append(best[1])
        inside &= best[1].test(x)
    return tuple(rule)


def precision(rule: Rule, x: pd.DataFrame, bad: np.ndarray) -> float:
    covered = covers(rule, x)
    return ((bad & covered).sum() + 1) / (covered.sum() + 2)


def learn_rules(statistics: pd.DataFrame, bad: np.ndarray, seed: int = 0) -> list[Rule]:
    """Ordered rules for poor texts; none if the sample supports none."""
    x = pd.DataFrame({f: statistics[a] / statistics[b].clip(lower=1) for f, (a, b) in FEATURES.items()})
    held = np.random.default_rng(seed).random(len(x)) < 1 / 3
    rules: list[Rule] = []
    left = np.ones(len(x), bool)
    while len(rules) < MAX_RULES and (bad & left & ~held).sum() >= MIN_COVERED:
        rule = grow(x[left & ~held], bad[left & ~held])
        if not rule:
            break
        check = left & held
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: precision(r, x[check], bad[check]))
        everything = covers(rule, x) & left
        if bad[everything].sum() < MIN_COVERED or bad[everything].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~everything
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a text stays, as one ordered conditional expression over ``STATISTICS``."""
    features = {f: F.col(a) / F.greatest(F.col(b), F.lit(1)) for f, (a, b) in FEATURES.items()}
    if not rules:
        return F.lit(True)
    chain = F.when(covers(rules[0], features), F.lit(False))
    for rule in rules[1:]:
        chain = chain.when(covers(rule, features), F.lit(False))
    return chain.otherwise(F.lit(True))


def quality_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from the statistics of a bounded sample of labelled documents."""
    sample = add_statistics(labelled_sample(docs, labels, ["quality"])).select("doc_id", "quality", *STATISTICS)
    rows = sample.toPandas().sort_values("doc_id", ignore_index=True)
    return learn_rules(rows, (rows["quality"] == 0).to_numpy())


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``STATISTICS``, ``base_failed`` (a fixed rule rejects the text) and ``kept``.

    Empty and NULL texts have no words and fail the fixed rules.
    """
    rules = quality_rules(docs, labels)
    judged = add_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    )
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))
