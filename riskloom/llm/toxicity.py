"""Toxicity categories predicted one after the other by a classifier chain.

Each category has a linear (logistic) model over the words that tell toxic from
other texts. The second and later models also see the probabilities of the
categories before them. In training those come from models that have not seen
the row (out-of-fold predictions), so a later link learns how far it can trust
an earlier one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.text import plain_words, text_column, with_results

FEATURES = 500
# Longer words also count by so much of their beginning (UTF-8).
STEM_BYTES = 6
MIN_TEXTS = 5
FOLDS = 4
# Characters of a training text; longer ones are read in parts.
TRAINING_CHARS = 20_000
PENALTY = 0.2


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 400) -> np.ndarray:
    """Weights and bias by accelerated gradient descent on the penalised likelihood."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    decay = np.full(x.shape[1], penalty, np.float32)
    decay[-1] = 0
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = x.T @ (x @ v)
        top = np.linalg.norm(v)
        v /= top
    rate = 1 / (top / 4 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        new = ahead - rate * (x.T @ (sigmoid(x @ ahead) - y) + decay * ahead)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def terms(text: bytes) -> set[bytes]:
    """The distinct words of a text, and the beginnings that inflected and compound words share."""
    words = set(plain_words(text))
    return words | {w[:STEM_BYTES] + b"*" for w in words if len(w) > STEM_BYTES}


def telling_words(sets: list[set[bytes]], targets: np.ndarray, size: int) -> list[bytes]:
    """Words whose share of texts differs most, in standard errors, between a category and the rest."""
    total, best = Counter(), Counter()
    for s in sets:
        total.update(s)
    for y in targets.T:
        inside, n = Counter(), max(int(y.sum()), 1)
        for s, positive in zip(sets, y):
            if positive:
                inside.update(s)
        for w, c in total.items():
            if c >= MIN_TEXTS:
                share = c / len(sets)
                best[w] = max(best[w], abs(inside[w] / n - share) / np.sqrt(share * (1 - share) / n + 1e-9))
    return [w for w, _ in sorted(best.items(), key=lambda item: (-item[1], item[0]))[:size]]


@dataclass
class ToxicityChain:
    words: dict[bytes, int]
    links: list[np.ndarray]  # weights of words, of earlier probabilities, and the bias

    def probabilities(self, text: bytes) -> tuple[float, ...]:
        rows = [self.words[w] for w in terms(text) & self.words.keys()]
        out: list[float] = []
        for w in self.links:
            z = w[rows].sum() + w[-1] + sum(a * b for a, b in zip(w[len(self.words) : -1], out))
            out.append(float(sigmoid(z)))
        return tuple(out)


def train(texts: Sequence[bytes], targets: np.ndarray, size: int = FEATURES, seed: int = 0) -> ToxicityChain:
    """Fit the chain; ``targets`` has a 0/1 column per category, in chain order."""
    sets = [terms(t) for t in texts]
    words = {w: i for i, w in enumerate(telling_words(sets, targets, size))}
    x = np.zeros((len(sets), len(words)), np.float32)
    for i, s in enumerate(sets):
        x[i, [words[w] for w in s & words.keys()]] = 1
    fold = np.random.default_rng(seed).integers(0, FOLDS, len(sets))
    links = []
    for k, y in enumerate(targets.T.astype(np.float32)):
        links.append(fit_logistic(x, y))
        if k + 1 < targets.shape[1]:
            unseen = np.zeros((len(sets), 1), np.float32)
            for f in range(FOLDS):
                w = fit_logistic(x[fold != f], y[fold != f])
                unseen[fold == f, 0] = sigmoid(x[fold == f] @ w[:-1] + w[-1])
            x = np.hstack([x, unseen])
    return ToxicityChain(words, links)


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ToxicityChain:
    """A chain from a bounded sample of labelled documents; ``categories`` are 0/1 columns of ``labels``."""
    rows = labelled_sample(docs, labels, categories, chars=TRAINING_CHARS).toPandas().sort_values("doc_id", ignore_index=True)
    return train([t.encode() for t in rows["text"]], rows[categories].to_numpy())


def score_toxicity(docs: DataFrame, chain: ToxicityChain, categories: list[str]) -> DataFrame:
    """Add ``p_<category>`` for each whole text; NULL and empty texts get the score of no words."""
    model = docs.sparkSession.sparkContext.broadcast(chain)  # FEATURES words and weights
    names = [f"p_{c}" for c in categories]

    def prepare():
        return lambda texts: map(model.value.probabilities, texts)

    schema = ", ".join(f"{n} double" for n in names)
    return with_results(docs, text_column("text", schema, prepare, binary=True), names)
