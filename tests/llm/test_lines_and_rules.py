"""Boilerplate removal and text statistics against direct readings, on texts made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm import line_dedup, quality_rules

NOTICE = "All rights reserved by the invented company."


def test_widespread_lines_stay_once(spark):
    rows = [(k, f"own line number {k} of this page\n{NOTICE}", f"site{k}", "x") for k in range(4)]
    rows += [(8, f"{NOTICE}\n{NOTICE}", None, "x"), (9, None, "site1", "x"), (9, None, "site1", "x"), (10, "", "site2", "x")]
    rows += [(k, "a long line that a single site repeats", "site0", "x") for k in (20, 21, 22)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    got = line_dedup.remove_boilerplate(docs, min_sites=4).orderBy("doc_id").collect()
    want = {k: f"own line number {k} of this page" for k in (1, 2, 3)} | {8: ""}
    assert [(r.doc_id, r.text) for r in got] == sorted(((d, want.get(d, t)) for d, t, _, _ in rows), key=lambda r: r[0])
    assert {r.doc_id: r.n_removed for r in got if r.n_removed} == {1: 1, 2: 1, 3: 1, 8: 2}
    assert {r.line for r in got} == {"x"}
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_long_lines_of_two_sites_stay_once(spark):
    passage = " ".join(f"word{k}" for k in range(55))
    rows = [(1, f"first page\n{passage}", "a"), (2, f"second page\n{passage}", "b"), (3, f"{passage} more", "a"), (4, f"{passage} more", "a")]
    rows += [(k, f"{NOTICE}\npage {k}", f"site{k}") for k in range(10, 17)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(docs).collect()}
    assert got == {d: t for d, t, _ in rows} | {2: "second page"}


@pytest.mark.parametrize("seed", range(20))
def test_repeated_words_equal_direct_count(seed):
    rng = np.random.default_rng(seed)
    words = [b"ab"[k : k + 1] for k in rng.integers(0, 2, rng.integers(0, 60))]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
    assert quality_rules.text_statistics(b" ".join(words))[4] == len(inside)


def test_judging_odd_rows(spark):
    plain = " ".join(f"word{k}" for k in range(40))
    rows = [(1, plain, 5), (2, None, 5), (3, "", 5), (None, plain, 5), (4, "same words again " * 20, 5), (1, plain, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    got = quality_rules.judge(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.kept) for r in got) == [
        (0, 40, True), (1, 40, True), (1, 40, True), (2, 0, False), (3, 0, False), (4, 60, False),
    ]
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_mirrored_text_of_very_many_lines(spark):
    lines = [f"line number {k} of a long mirrored text" for k in range(60_000)]
    rows = [(1, "a", "\n".join(lines)), (2, "b", "\n".join(["own", *lines, "end", lines[5]]))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=2).collect()}
    assert got[1].text == rows[0][2] and got[1].n_removed == 0
    assert (got[2].text, got[2].n_removed) == ("own\nend", 60_001)
