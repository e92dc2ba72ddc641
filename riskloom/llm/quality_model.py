"""Quality scores from supervised subword embeddings.

Every word and every character n-gram of 3 or 4 characters has a learned vector
in a hashed table, and so has the word pair "the same word twice", which marks
filler text. A document is the average of its vectors, and a softmax over
two classes gives the probability of good quality. Training is stochastic
gradient descent in NumPy on a bounded sample. For scoring, the output layer is
folded into the table: each vector becomes one number, and a document's score
needs only sums.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq, mul
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.labelled import labelled_sample
from riskloom.llm.text import text_column, with_results

BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 4
TRAINING_ROWS = 2_500
# Characters of a training text; longer ones are read in parts.
TRAINING_CHARS = 6_000
RATE = 0.5
# The table row of "the same word twice"; it counts as many rows as a word's n-grams do together.
REPEAT, REPEAT_WEIGHT = 0, 10
MAX_KNOWN_WORDS = 300_000


def subwords(word: bytes, buckets: int = BUCKETS) -> list[int]:
    """Table rows of a word and of its character n-grams, with marks for its ends."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    parts = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    return [1 + crc32(p.encode()) % (buckets - 1) for p in [f"={marked}", *parts]]


def repeats(words: list[bytes]) -> int:
    """Words that equal the word before them."""
    return sum(map(eq, words, words[1:]))


@dataclass
class QualityModel:
    weights: np.ndarray  # one number per table row: good against poor

    def scorer(self):
        """A function from texts to probabilities, with a bounded table of known words."""
        known: dict[bytes, tuple[float, int]] = {}

        def score(texts: list[bytes]) -> list[tuple[float]]:
            out = []
            for text in texts:
                words = text.split()
                counts = Counter(words)
                twice = repeats(words)
                if len(known) > MAX_KNOWN_WORDS:
                    known.clear()
                for word in [w for w in counts if w not in known]:
                    rows = subwords(word, len(self.weights))
                    known[word] = (float(self.weights[rows].sum()), len(rows))
                sums, sizes = zip(*map(known.__getitem__, counts)) if counts else ((), ())
                size = sum(map(mul, sizes, counts.values())) + REPEAT_WEIGHT * twice
                total = sum(map(mul, sums, counts.values())) + REPEAT_WEIGHT * twice * self.weights[REPEAT]
                z = total / size if size else 0.0
                out.append((float(1 / (1 + np.exp(-np.clip(z, -500, 500)))),))
            return out

        return score


def train(texts: list[bytes], good: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> QualityModel:
    """Fit table and output layer; texts without words are left out."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((2, DIMENSIONS), np.float32)
    known: dict[bytes, np.ndarray] = {}
    rows = []
    for text, y in zip(texts, good):
        words = text.split()
        for w in [w for w in set(words) if w not in known]:
            known[w] = np.array(subwords(w), np.int32)
        if words:
            twice = np.full(REPEAT_WEIGHT * repeats(words), REPEAT, np.int32)
            ids, n = np.unique(np.concatenate([twice, *[known[w] for w in words]]), return_counts=True)
            rows.append((ids, (n / n.sum()).astype(np.float32), int(y)))
    steps, done = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(rows)):
            ids, share, y = rows[k]
            rate = RATE * (1 - done / steps)
            done += 1
            mean = share @ table[ids]
            z = output @ mean
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[y] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            # A row's share of the average is tiny, so its step is scaled by the number of rows.
            table[ids] -= rate * np.minimum(share * len(ids), 5)[:, None] * back
    return QualityModel(table @ (output[1] - output[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, where: Column | None = None) -> QualityModel:
    """A model from a bounded sample of the labelled documents that meet ``where``."""
    rows = labelled_sample(docs, labels, ["quality"], TRAINING_ROWS, where, TRAINING_CHARS).toPandas().sort_values("doc_id", ignore_index=True)
    return train([t.encode() for t in rows["text"]], rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality of each whole text; texts without words get 0.5."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)  # half a megabyte
    prepare = lambda: QualityModel(weights.value).scorer()
    return with_results(docs, text_column("text", "score double", prepare, binary=True), ["score"])


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, that never serves for training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
