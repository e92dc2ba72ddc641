"""Runs of repeated phrases against a search through all periods; the texts are made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.periodic_runs import collapse_repeats, find_runs, repeats_of


def all_runs(words):
    """Every run of at least six words and four of its smallest periods, by comparing words one by one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(6, 4 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=6))
def test_runs_equal_a_search_through_all_periods(parts):
    words = [w for phrase, times in parts for w in phrase * times]
    text = " ".join(map(str, words)).encode()
    runs, collapsed = repeats_of(text)
    assert runs == all_runs(words)
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    assert collapsed == " ".join(str(w) for i, w in enumerate(words) if i not in dropped)


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "no no no\tno no no"), (4, "no no no\tno no no"), (5, "go on " * 3 + "stop"), (6, "é\x1cü " * 7 + "end")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "text AS runs", "1 AS row", "2 AS found")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_repeats(docs).collect()}
    assert got == {
        1: ([], ""),
        2: ([], ""),
        3: ([], ""),
        4: ([(0, 6, 1)], "no"),
        5: ([], "go on go on go on stop"),
        6: ([(0, 7, 1)], "é\x1cü end"),
    }
    assert collapse_repeats(docs).count() == len(rows)
    assert collapse_repeats(docs.limit(0)).columns == ["doc_id", "text", "row", "found", "runs", "collapsed"]


@pytest.mark.parametrize("period", [1, 7, 40_000])
def test_very_long_text(period):
    rng = np.random.default_rng(period)
    phrase = np.arange(period) if period < 10 else rng.integers(0, 500, period)
    words = np.concatenate([rng.integers(1000, 900_000, 100_000), np.tile(phrase, 200_000 // period), [-1]])
    assert find_runs(words) == [(100_000, 200_000 // period * period, period)]
