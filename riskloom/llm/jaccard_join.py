"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two texts whose shingle sets overlap enough must share a token among the first
few of each set, whatever order all tokens are put in. One order alone leaves
many false candidates. Here candidates have to share prefix tokens under
several global orders, and only the pairs that pass every order are compared in
full. All orders put rare shingles first and differ in how they break ties.

The steps:

1. Texts with equal shingle sets become one node.
2. Shingles travel in packed arrays, split by hash, to be counted over the
   corpus. Shingles of a single node can't link anything: they only use up the
   prefix. Most documents end here, since single shingles fill their prefix.
3. In the prefix index of the first order, each member of a token's group is
   compared with the group's least edited member. That joins big groups of
   copies with as many comparisons as there are members.
4. Pairs that are still in different components, share a token and have
   sizes that allow a link are compared as well, so no link is missed that
   would join two components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.text import bound_batches, mix, slices, text_column, window_hashes, with_results, word_hashes
from riskloom.session import materialize

WIDTH = 5
PERCENT = 80
ORDERS = 3
# Shingles that one task sorts at a time.
TASK_SHINGLES = 500_000


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct hashed shingles of a text: words between ASCII white space, A-Z in lower case."""
    return np.unique(window_hashes(word_hashes(text.lower().split()), width))


def node_of(tokens: np.ndarray) -> int:
    """One number for a shingle set; equal sets have equal numbers."""
    return int(mix(tokens ^ np.uint64(0x9E3779B97F4A7C15)).sum().view(np.int64)) if len(tokens) else 0


def shingle_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``n_shingles`` and ``node``, the number of the whole set (NULL without words)."""
    def prepare():
        def per_texts(texts):
            for t in texts:
                s = shingles(t, width)
                yield len(s), node_of(s) if len(s) else None

        return per_texts

    return with_results(docs, text_column("text", "n_shingles bigint, node bigint", prepare, binary=True), ["n_shingles", "node"])


def dealt(values: dict[str, np.ndarray], by: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Packed arrays, one row for each part of the hash range of ``by``."""
    part = ((by >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(part.astype(np.uint32), kind="stable")
    present, starts = np.unique(part[order], return_index=True)
    ends = [*starts[1:], len(order)]
    columns = {"part": pa.array(present.astype(np.int32))}
    for name, v in values.items():
        v = v[order]
        columns[name] = pa.array([v[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    yield pa.RecordBatch.from_pydict(columns)


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def corpus_shingles(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """All shingles with their node and its size, in packed arrays split by shingle hash."""
    def run(batches):
        for batch in batches:
            texts = batch.column(0)
            for lo, hi in slices(texts):
                sets = {node_of(s): s for t in texts[lo:hi].to_pylist() if t and len(s := shingles(t, width))}
                if sets:
                    sizes = np.array([len(s) for s in sets.values()], np.int32)
                    tokens = np.concatenate(list(sets.values()))
                    nodes = np.repeat(np.array(list(sets), np.int64), sizes)
                    yield from dealt({"tokens": tokens, "nodes": nodes, "sizes": np.repeat(sizes, sizes)}, tokens, parts)
            pa.default_memory_pool().release_unused()

    bound_batches(docs)
    packed = docs.select(F.col("text").cast("binary").alias("text"))
    return packed.mapInArrow(run, "part int, tokens binary, nodes binary, sizes binary")


def shared_shingles(packed: DataFrame, parts: int) -> DataFrame:
    """Shingles of two or more nodes with how common they are, in packed arrays split by node."""
    def count(table: pa.Table) -> pa.Table:
        tokens, nodes, sizes = (unpacked(table, n, k) for n, k in (("tokens", np.uint64), ("nodes", np.int64), ("sizes", np.int32)))
        order = np.lexsort((nodes, tokens))
        tokens, nodes, sizes = tokens[order], nodes[order], sizes[order]
        first = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])])
        tokens, nodes, sizes = tokens[first], nodes[first], sizes[first]
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        counts = np.diff(np.concatenate([starts, [len(tokens)]]))
        rarity = np.repeat(np.frexp(counts)[1].astype(np.uint8), counts)
        shared = rarity > 1
        found = {"tokens": tokens[shared], "nodes": nodes[shared], "sizes": sizes[shared], "rarity": rarity[shared]}
        return pa.Table.from_batches(dealt(found, mix(nodes[shared].view(np.uint64)), parts))

    schema = "part int, tokens binary, nodes binary, sizes binary, rarity binary"
    return packed.groupBy("part").applyInArrow(count, schema)


def linkable_nodes(shared: DataFrame, percent: int) -> DataFrame:
    """``(node, size, tokens, rarity)`` of nodes with a shared shingle in their prefix, rare shingles first."""
    schema = pa.schema([("node", pa.int64()), ("size", pa.int32()), ("tokens", pa.binary()), ("rarity", pa.binary())])

    def gather(table: pa.Table) -> pa.Table:
        tokens, nodes = unpacked(table, "tokens", np.uint64), unpacked(table, "nodes", np.int64)
        sizes, rarity = unpacked(table, "sizes", np.int32), unpacked(table, "rarity", np.uint8)
        order = np.lexsort((tokens, rarity, nodes))
        tokens, nodes, sizes, rarity = tokens[order], nodes[order], sizes[order], rarity[order]
        starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(nodes)), bool), nodes[1:] != nodes[:-1]]))
        ends = np.concatenate([starts[1:], [len(nodes)]])
        size = sizes[starts].astype(np.int64)
        able = np.flatnonzero(100 * (ends[: len(starts)] - starts) >= percent * size)
        rows = [
            (int(nodes[starts[k]]), int(size[k]), tokens[starts[k] : ends[k]].tobytes(), rarity[starts[k] : ends[k]].tobytes())
            for k in able
        ]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, schema)], schema=schema)

    return shared.groupBy("part").applyInArrow(gather, "node bigint, size int, tokens binary, rarity binary")


def prefix_index(nodes: DataFrame, percent: int) -> DataFrame:
    """``(token, node, size, edits, reach)`` for each shared prefix shingle under the first order.

    ``edits`` counts the node's own shingles. ``reach`` is the largest partner
    that could still overlap enough if this were the first shared shingle.
    """
    def run(batches):
        for batch in batches:
            for node, size, tokens in zip(*(batch.column(k).to_pylist() for k in range(3))):
                tokens = np.frombuffer(tokens, np.int64)
                reach = (100 + percent) * (len(tokens) - np.arange(len(tokens))) // percent - size
                n = int(np.count_nonzero(100 * reach >= percent * size))
                columns = [tokens[:n], np.full(n, node), np.full(n, size), np.full(n, size - len(tokens)), reach[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "node", "size", "edits", "reach"])

    return nodes.select("node", "size", "tokens").mapInArrow(run, "token bigint, node bigint, size bigint, edits bigint, reach bigint")


def linked(a: tuple, b: tuple, percent: int, orders: int) -> bool:
    """Whether two nodes overlap enough: prefixes under the further orders first, then the whole sets."""
    (size_a, tokens_a, rarity_a), (size_b, tokens_b, rarity_b) = a, b
    needed = -(-percent * (size_a + size_b) // (100 + percent))
    spare_a, spare_b = len(tokens_a) - needed + 1, len(tokens_b) - needed + 1
    if spare_a < 1 or spare_b < 1:
        return False
    for k in range(1, orders):
        first = [
            t[np.lexsort((mix(t + np.uint64(k)), r))[:n]] for t, r, n in ((tokens_a, rarity_a, spare_a), (tokens_b, rarity_b, spare_b))
        ]
        if not len(np.intersect1d(*first, assume_unique=True)):
            return False
    return len(np.intersect1d(tokens_a, tokens_b, assume_unique=True)) >= needed


def verified(pairs: DataFrame, nodes: DataFrame, percent: int, orders: int) -> DataFrame:
    """The ``pairs(a, b)`` that are links."""
    def run(batches):
        for batch in batches:
            c = batch.to_pydict()
            side = lambda s, k: (c[f"size_{s}"][k], np.frombuffer(c[f"tokens_{s}"][k], np.uint64), np.frombuffer(c[f"rarity_{s}"][k], np.uint8))
            keep = [k for k in range(len(c["a"])) if linked(side("a", k), side("b", k), percent, orders)]
            yield pa.RecordBatch.from_pydict({n: pa.array([c[n][k] for k in keep], pa.int64()) for n in ("a", "b")})

    for s in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(s), *[F.col(x).alias(f"{x}_{s}") for x in ("size", "tokens", "rarity")]), s)
    return pairs.mapInArrow(run, "a bigint, b bigint")


def ordered_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def linked_nodes(nodes: DataFrame, percent: int, orders: int) -> DataFrame:
    """``(node, component)`` of all nodes that have a link."""
    index = materialize(prefix_index(nodes, percent))
    groups = index.groupBy("token").agg(F.min(F.struct("edits", "node")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    to_hub = index.join(groups, "token").where("node != hub.node")
    links = materialize(verified(ordered_pairs(to_hub, "node", "hub.node"), nodes, percent, orders))
    components = materialize(connected_components(links))
    placed = index.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    placed = materialize(placed.join(mixed.select("token"), "token", "left_semi"))
    x, y = placed.alias("x"), placed.alias("y")
    fits = "x.token = y.token AND x.component < y.component AND x.size <= y.reach AND y.size <= x.reach"
    rest = materialize(verified(ordered_pairs(x.join(y, F.expr(fits)), "x.node", "y.node"), nodes, percent, orders))
    return components if rest.isEmpty() else connected_components(links.unionByName(rest))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, orders: int = ORDERS, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to each document.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; a shorter text counts as one
    shingle. ``component_id`` is the smallest ``doc_id`` that links lead to. A
    text without words is linked with nothing and keeps its own id. ``keep``
    names the input columns to carry along (default: all). A row without an id
    gets the id of its component, if that has one.
    """
    sets = shingle_sets(docs, width)
    sets = materialize(sets.select(*dict.fromkeys(["doc_id", *(docs.columns if keep is None else keep), "n_shingles", "node"])))
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = max(total // TASK_SHINGLES + 1, docs.sparkSession.sparkContext.defaultParallelism)
    nodes = materialize(linkable_nodes(shared_shingles(corpus_shingles(docs, width, parts), parts), percent))
    components = linked_nodes(nodes, percent, orders)
    first = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    grouped = first.join(components, "node", "left").where("copies > 1 OR component IS NOT NULL")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "component").select("node", "smallest")
    return sets.join(named, "node", "left").withColumn("component_id", F.coalesce("smallest", "doc_id")).drop("node", "smallest")


def keep_one_of_each(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents without their near duplicates: of each component the row with the smallest id stays.

    Texts without words all stay. Repeated rows of one id and text count as one
    document; rows of one id with different texts are judged separately.
    """
    columns = docs.columns
    keyed = docs.select(*[f"`{c}`" for c in columns], F.xxhash64("text").alias("_text"))
    found = materialize(near_duplicates(keyed.select("doc_id", "text", "_text"), width, percent, keep=["_text"]))
    key = ["doc_id", "_text"]
    same = lambda other: [keyed[c].eqNullSafe(other[c]) for c in key]
    dropped = found.where("NOT component_id <=> doc_id").select(*key).distinct()
    kept = keyed.join(dropped, same(dropped), "left_anti")
    repeated = materialize(found.where("n_shingles > 0").groupBy(*key).count().where("count > 1").select(*key))
    if not repeated.isEmpty():
        again = kept.join(repeated, same(repeated), "left_semi").dropDuplicates(key)
        kept = kept.join(repeated, same(repeated), "left_anti").unionByName(again)
    return kept.drop("_text")
