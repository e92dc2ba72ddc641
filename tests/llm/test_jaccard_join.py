"""The Jaccard join against a comparison of all pairs, on texts made up for the tests."""

import itertools

import numpy as np
import pytest

from riskloom.llm import jaccard_join as J


def expected(rows, width, percent):
    """Component of each row by comparing all pairs of sets."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set())
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            parent[root(b)] = root(a)
    ids = {}
    for k, (doc, _) in enumerate(rows):
        ids.setdefault(root(k), []).append(doc)
    return sorted((doc, len(sets[k]), min(ids[root(k)])) for k, (doc, _) in enumerate(rows))


def made_up(seed, size=60, copies=12):
    """Texts with chains of edits, so that components reach past single links."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(5):
        words = [f"w{x}" for x in rng.integers(0, 300, size)]
        for _ in range(copies):
            rows.append(" ".join(words))
            rows.append(" ".join(words).upper() + " ")
            words = list(words)
            for at in rng.integers(0, size, rng.integers(1, 3)):
                words[at] = f"v{rng.integers(0, 10**6)}"
    rows += [None, "", " \n", "a", "A", "a b", "b a", "x y z", "X\ty\nz"]
    return list(enumerate(rows))


@pytest.mark.parametrize("seed,width,percent", [(1, 4, 85), (2, 5, 80), (3, 2, 85), (4, 1, 90)])
def test_components_equal_comparison_of_all_pairs(spark, seed, width, percent):
    rows = made_up(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = J.near_duplicates(docs, width, percent, keep=["doc_id"])
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert got == expected(rows, width, percent)


def test_one_of_each_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(5, text, 1), (3, text + " end", 2), (3, text + " end", 2), (None, text, 3), (None, None, 4), (7, "", 5), (7, "", 5), (3, "other words", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    kept = J.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == [2, 4, 5, 5, 6]
    assert J.keep_one_of_each(docs.limit(0)).count() == 0
