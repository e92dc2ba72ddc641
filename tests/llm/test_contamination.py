"""Suffix-array search against a direct scan for passages, on texts made up for the tests."""

import re

import numpy as np
import pytest

from riskloom.llm import contamination as C

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def direct(texts, items, window):
    """Words hit and items found, by comparing every window with every place."""
    out = []
    for t in texts:
        w = words(t)
        hit, found = set(), set()
        for item, text in items:
            q = words(text)
            n = min(window, len(q))
            for k in range(len(q) - n + 1 if n else 0):
                for p in range(len(w) - n + 1):
                    if w[p : p + n] == q[k : k + n]:
                        hit |= set(range(p, p + n))
                        found.add(str(item))
        out.append((len(w), len(hit), sorted(found)))
    return out


def made_up(seed):
    rng = np.random.default_rng(seed)
    vocabulary = ["a", "B", "é", "c1", "d"]
    draw = lambda n: " ".join(rng.choice(vocabulary, n))
    texts = [draw(rng.integers(0, 40)) for _ in range(12)] + [None, "", "...", "a", "a a a a a a"]
    items = [(i, draw(rng.integers(0, 9))) for i in range(6)] + [(7, "A"), (8, None), (9, "!"), (10, "a a a")]
    return texts, items


@pytest.mark.parametrize("seed", range(15))
def test_search_equals_direct_scan(seed):
    texts, items = made_up(seed)
    passages = C.Passages([(str(i), (t or "").encode()) for i, t in items], 4)
    got = C.search_shard([(t or "").encode() for t in texts], [None] * len(texts), passages)
    assert [g[:3] for g in got] == direct(texts, items, 4)


def test_blocks_of_the_benchmark_add_up(spark, monkeypatch):
    texts, items = made_up(99)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = C.find_passages(docs, benchmark, 4).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in whole] == direct(texts, items, 4)
    monkeypatch.setattr(C.benchmark_blocks, "__defaults__", (20,))
    assert len(C.benchmark_blocks(benchmark)) > 2
    assert C.find_passages(docs, benchmark, 4).orderBy("doc_id").collect() == whole


def test_decontaminate_keeps_clean_rows_and_columns(spark):
    item = " ".join(f"w{i}" for i in range(20))
    long = " ".join(f"v{i}" for i in range(400))
    rows = [(1, item, "a"), (2, f"{long} {item}", "b"), (3, "clean", "c"), (4, None, "d"), (4, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = C.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 4]
    assert C.decontaminate(docs, benchmark.limit(0)).count() == 5
    assert C.decontaminate(docs.limit(0), benchmark).count() == 0
