"""Stretches of text in which a phrase is repeated over and over.

A run is a stretch of words with a period ``q`` (words ``q`` apart are the same)
that can't be extended. Each appended word is looked up in a suffix automaton.
Its link tree is a link-cut tree in which every path holds the place where its
words last occurred. Access to the new prefix recolours the path to the root, and
the old colours passed on the way are the nearest earlier places of all its
suffixes: one that ends ``q`` words before and is at least ``q`` words long
makes a square, which is then extended to the whole run.

Words that no long run can contain are told by a plain sort of three-word
windows, so in ordinary text the automaton has little to read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import text_column, window_hashes

MIN_LENGTH = 6
MIN_REPEATS = 4
GRAM = 3


class LinkTree:
    """Suffix links as a link-cut tree whose preferred paths carry the end of their last occurrence."""

    def __init__(self, parent: list[int]):
        self.up = parent  # of a path's topmost splay node: the link that leaves the path
        self.shallow = [0] * len(parent)
        self.deep = [0] * len(parent)
        self.end = [-1] * len(parent)  # valid at the topmost splay node of each path

    def splay(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        while True:
            p = up[x]
            if not p or (shallow[p] != x and deep[p] != x):
                return
            g = up[p]
            inner = g and (shallow[g] == p or deep[g] == p)
            if inner:
                self.rotate(p if (shallow[g] == p) == (shallow[p] == x) else x)
            self.rotate(x)

    def rotate(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        p = up[x]
        g = up[p]
        if shallow[p] == x:
            moved = shallow[p] = deep[x]
            deep[x] = p
        else:
            moved = deep[p] = shallow[x]
            shallow[x] = p
        if moved:
            up[moved] = p
        if g:
            if shallow[g] == p:
                shallow[g] = x
            elif deep[g] == p:
                deep[g] = x
        up[x], up[p] = g, x
        self.end[x] = self.end[p]

    def access(self, node: int, end: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to the root the colour ``end``; returns ``(deepest node, old colour)`` of each path it met."""
        met, below, x = [], 0, node
        while x:
            self.splay(x)
            met.append((x, self.end[x]))
            cut = self.deep[x]
            if cut:
                self.end[cut] = self.end[x]
            self.deep[x] = below
            below, x = x, self.up[x]
        self.splay(node)
        self.end[node] = end
        return met


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Link and length of each state (1 is the root, 0 stands for none), and the state of each prefix."""
    link, length, steps, prefix = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for w in words:
        new = len(link)
        link.append(1)
        length.append(length[last] + 1)
        steps.append({})
        p = last
        while p and w not in steps[p]:
            steps[p][w] = new
            p = link[p]
        if p:
            q = steps[p][w]
            if length[q] != length[p] + 1:
                copy = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                steps.append(steps[q].copy())
                link[q] = copy
                while p and steps[p].get(w) == q:
                    steps[p][w] = copy
                    p = link[p]
                q = copy
            link[new] = q
        prefix.append(new)
        last = new
    return link, length, prefix


def agreement(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the one ``period`` before."""
    n, size = 0, 64
    while True:
        lo, hi = (at + n, min(at + n + size, len(words))) if step > 0 else (max(at - n - size + 1, period), at - n + 1)
        if lo >= hi:
            return n
        same = words[lo:hi] == words[lo - period : hi - period]
        wrong = np.flatnonzero(~same[::step])
        if len(wrong):
            return n + int(wrong[0])
        n, size = n + hi - lo, size * 4


def repetitive_parts(words: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the parts that can hold a run of at least ``MIN_REPEATS`` periods.

    In such a run of period ``q`` each three-word window after the first ``q`` words
    occurred at most ``q`` words before, and at least ``3 * q - 2`` of them, and three, stand in a row.
    """
    grams = window_hashes(words.astype(np.uint64), GRAM)
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    back = np.zeros(len(grams) + 2, np.int64)  # with a window before the first and after the last
    back[order[1:][again] + 1] = (order[1:] - order[:-1])[again]
    near = back > 0
    for _ in range(8):  # further rounds would only leave out a little more
        edges = np.flatnonzero(near[1:] != near[:-1])
        begin, end = edges[::2], edges[1::2]
        period = np.where(end - begin >= MIN_LENGTH - GRAM, (end - begin + 2) // (MIN_REPEATS - 1), 0)
        within = np.flatnonzero(near)
        far = back[within] > np.repeat(period, end - begin)
        if not far.any():
            break
        near[within[far]] = False
    parts = []
    for lo, hi in zip(np.maximum(begin - period, 0).tolist(), (end + GRAM - 1).tolist()):
        if parts and lo <= parts[-1][1]:
            parts[-1] = (parts[-1][0], max(hi, parts[-1][1]))
        else:
            parts.append((lo, hi))
    return parts


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of at least six words and four periods, in order; ``words`` are numbers."""
    runs = set()
    for lo, hi in repetitive_parts(words):
        link, length, prefix = suffix_automaton(words[lo:hi].tolist())
        tree = LinkTree(link)
        known = {}  # period: end of the last run that has it
        for i, node in enumerate(prefix, lo):
            for state, before in tree.access(node, i):
                period = i - before
                if before < 0 or period > length[state] or known.get(period, 0) > i:
                    continue
                start = i + 1 - agreement(words, i, period, -1) - period
                end = known[period] = i + 1 + agreement(words, i + 1, period, 1)
                if end - start >= max(MIN_LENGTH, MIN_REPEATS * period):
                    runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repeats_of(text: bytes) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without what only repeats the first period of a run."""
    words = text.split()
    number = {w: k for k, w in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words))) if len(words) >= MIN_LENGTH else []
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return runs, b" ".join(words).decode()


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, an array of ``(start, length, period)`` in words, and ``collapsed``, the text that says each repeated phrase once.

    Words are separated by ASCII white space; ``collapsed`` joins them by single spaces. NULL and empty
    texts have no runs and an empty ``collapsed``. Repeated rows stay, and input columns named like a
    result are replaced. Memory follows the longest repetitive part of a single text.
    """
    kept = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    schema = "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
    found = text_column("text", schema, lambda: lambda texts: [repeats_of(t) for t in texts], binary=True)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), found.alias("found"))
    return packed.select("row.*", "found.*")
