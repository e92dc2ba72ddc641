"""Benchmark passages inside training texts, found with suffix arrays.

The words of the training documents are indexed in shards. A shard's suffix
array lists all its word positions in the order of the text that follows them.
Every suffix of the benchmark items is looked up in every shard by binary
search: the suffixes that begin with the same ``WINDOW`` words form one
interval of the array, which gives all places at once. Longer verbatim matches
are runs of consecutive places. The benchmark travels to the tasks in blocks of
bounded size; the training side is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import plain_words, text_column, with_results, word_hashes

WINDOW = 13
# Characters of benchmark text in one block.
BLOCK_CHARS = 16_000_000
# A document is contaminated when at least one word in so many is inside a benchmark passage.
MAX_CLEAN_PART = 20

SEPARATOR = np.uint64(0)
RESULTS = ("n_words", "n_hit", "items", "longest_match", "hits")
HITS = "n_words bigint, n_hit bigint, items array<string>, longest_match int, hits array<struct<start:int,end:int>>"


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Word positions in the order of the ``depth`` or more words that follow them, by prefix doubling."""
    _, rank = np.unique(words, return_inverse=True)
    rank = rank.astype(np.int64)
    order = None
    done = 1
    while done < depth or order is None:
        after = np.zeros(len(rank), np.int64)
        after[:-done] = rank[done:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])]) if len(key) else []
        done *= 2
    return order


class Passages:
    """The distinct suffixes of benchmark items, cut at ``window`` words, with the items that hold them."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int = WINDOW):
        self.window = window
        held: dict[bytes, set[str]] = {}
        for item, text in items:
            h = word_hashes(plain_words(text))
            width = min(window, len(h))
            for k in range(len(h) - width + 1 if width else 0):
                held.setdefault(h[k : k + width].tobytes(), set()).add(item)
        rows = [np.frombuffer(s, np.uint64) for s in held]
        self.items = [sorted(i) for i in held.values()]
        self.width = np.array([len(r) for r in rows], np.int64)
        self.words = np.zeros((len(rows), window), np.uint64)
        for i, r in enumerate(rows):
            self.words[i, : len(r)] = r

    def bound(self, text: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
        """For each passage the first place in the suffix array that is not before it (or, ``after``, past it)."""
        lo = np.zeros(len(self.width), np.int64)
        hi = np.full(len(self.width), len(order), np.int64)
        columns = np.arange(self.window)
        counted = columns < self.width[:, None]
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            there = text[order[np.minimum(mid, len(order) - 1)][:, None] + columns]
            differs = (there != self.words) & counted
            first = differs.argmax(1)
            some = differs.any(1)
            rows = np.arange(len(mid))
            right = np.where(some, there[rows, first] < self.words[rows, first], after) & open_
            lo = np.where(right, mid + 1, lo)
            hi = np.where(open_ & ~right, mid, hi)
        return lo

    def search(self, text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: positions in the text and the number of the passage."""
        lo, hi = self.bound(text, order, False), self.bound(text, order, True)
        counts = hi - lo
        which = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[lo[which] + offset], which


def runs(marked: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def search_shard(texts: Sequence[bytes], earlier: Sequence[dict | None], passages: Passages) -> list[tuple]:
    """Find all passages in a shard of texts; ``earlier`` holds results of other benchmark blocks to add to."""
    hashed = [np.maximum(word_hashes(plain_words(t)), 1) for t in texts]
    sizes = np.array([len(h) for h in hashed], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int((sizes + 1).sum()) + passages.window, np.uint64)
    for b, h in zip(begins, hashed):
        text[b : b + len(h)] = h
    inside = text != SEPARATOR
    edges = np.zeros(len(text) + 1, np.int64)
    items: dict[int, set[str]] = {}
    if len(passages.width) and inside.any():
        order = suffix_array(text, passages.window)
        order = order[inside[order] & (order < len(text) - passages.window)]
        where, which = passages.search(text, order)
        np.add.at(edges, where, 1)
        np.add.at(edges, where + passages.width[which], -1)
        doc = np.searchsorted(begins, where, side="right") - 1
        for pair in np.unique(doc * len(passages.width) + which).tolist():
            d, p = divmod(pair, len(passages.width))
            items.setdefault(d, set()).update(passages.items[p])
    hit = np.cumsum(edges)[: len(text)] > 0
    out = []
    for d, (b, n) in enumerate(zip(begins.tolist(), sizes.tolist())):
        mine, before = hit[b : b + n], earlier[d]
        found = items.get(d, set())
        if before:
            found = found.union(before["items"])
            for r in before["hits"]:
                mine[r["start"] : r["end"]] = True
        if not found:
            out.append((n, 0, [], 0, []))
            continue
        spans = runs(mine)
        out.append((n, int(mine.sum()), sorted(found), int((spans[:, 1] - spans[:, 0]).max()), [{"start": int(a), "end": int(z)} for a, z in spans]))
    return out


def benchmark_blocks(benchmark: DataFrame, size: int = BLOCK_CHARS) -> list[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of about ``size`` characters."""
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    total = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = total // size + 1
    part = lambda k: known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
    return [[(r[0], r[1].encode()) for r in part(k).collect()] for k in range(n)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add what each whole text shares verbatim with the benchmark.

    ``n_words``, ``n_hit`` (words inside a shared passage), ``items`` (benchmark
    items found, sorted as text), ``longest_match`` (words) and ``hits`` (word
    positions). A passage is ``window`` consecutive words of an item, or a whole
    shorter item. NULL and empty texts have no words.
    """
    spark = docs.sparkSession
    for k, block in enumerate(benchmark_blocks(benchmark)):
        shared = spark.sparkContext.broadcast(Passages(block, window))
        earlier = F.struct("items", "hits") if k else F.lit(None).cast("struct<items:array<string>,hits:array<struct<start:int,end:int>>>")

        def prepare(shared=shared):
            return lambda texts, before: search_shard(texts, before, shared.value)

        docs = with_results(docs, text_column("text", HITS, prepare, binary=True, also=earlier), RESULTS)
    return docs


def contaminated(n_words: Column | str = "n_words", n_hit: Column | str = "n_hit") -> Column:
    """Whether benchmark passages make up a twentieth or more of a document."""
    hit, words = (F.col(c) if isinstance(c, str) else c for c in (n_hit, n_words))
    return (hit > 0) & (MAX_CLEAN_PART * hit >= words)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    columns = docs.columns
    packed = docs.select("text", F.struct(*[f"`{c}`" for c in columns]).alias("_row"))
    clean = find_passages(packed, benchmark).where(~contaminated())
    return clean.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns])
