"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with an assistant's. Turns can be kept, given
another role, deleted or, with an empty text, inserted. The cheapest list of
edits is a shortest path through a graph of (turn, role before) nodes. One
integer is the whole weight of a path: its high digits hold the cost, its low
digits the edits' letters from the first on, padded with zeros at the end. The
smallest integer is thus the cheapest repair and, among equally cheap ones, the
first in ASCII order.

Finding the edits needs no texts, only a few bytes a turn. The texts then pass
the finished edits in order as a stream, so no task ever holds a conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import struct_type

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# Role initials that may follow each other; "" stands for the beginning.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
# Roles that inserted turns and turns with a new role can have.
ROLE = {"u": "user", "a": "assistant"}
BITS = 3  # per letter of the edits

FINDINGS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
BATCH_ROWS = 1_000


@lru_cache(maxsize=50_000)
def short_edits(turns: str) -> tuple[int, str]:
    return cheapest_edits(turns)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation given as one character a turn.

    A character is the turn's role initial (``x`` for an unknown role), in upper case
    if its text is truncated, or ``-`` if the turn has to go.
    """
    # A cheapest repair inserts at most one turn beside each other turn, but for two at the very end.
    width = BITS * (2 * len(turns) + 2)
    letters = (1 << width) - 1
    never = 9 * (len(turns) + 1) << width

    def edit(letter: str, rest: int, extra: int = 0) -> int:
        """The weight of a path that begins with an edit and goes on with ``rest``."""
        cost = (rest >> width) + COST[letter] + extra
        first = "DIKR".index(letter) + 1
        return cost << width | first << width - BITS | (rest & letters) >> BITS

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in ROLE:
            best = {at: min(best[at], *[edit(INSERT, best[r]) for r in FOLLOWS[at] if r in ROLE]) for at in FOLLOWS}
        return best

    best = with_inserts({at: 0 if at in ENDS else never for at in FOLLOWS})
    for turn in reversed(turns):
        role, extra = turn.lower(), TRUNCATED_COST * turn.isupper()
        ways = {at: [edit(DELETE, best[at])] for at in FOLLOWS}
        if turn != "-":
            for at, follows in FOLLOWS.items():
                ways[at] += [edit(KEEP if r == role else REROLE, best[r], extra) for r in follows if r == role or r in ROLE]
        best = with_inserts({at: min(w) for at, w in ways.items()})
    weight = best[""]
    codes = [weight >> shift & 7 for shift in range(width - BITS, -1, -BITS)]
    return weight >> width, "".join("DIKR"[c - 1] for c in codes if c)


def findings(turns: Iterable[tuple]) -> tuple:
    """``FINDINGS`` of one conversation from its turns in order: ``(id, turn, initial, content, blank, truncated)``."""
    seen, marks, numbers = set(), [], []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    last = None
    for _, number, initial, content, blank, truncated in turns:
        fault = "blank" if blank else "duplicate" if content in seen else "truncated" if truncated else None
        if fault:
            counts[fault] += 1
        counts["illegal"] += last is not None and initial not in FOLLOWS.get(last or "?", "")
        mark = initial if initial and initial in "sua" else "x"
        marks.append("-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark)
        if number is not None and (not numbers or numbers[-1] != number):
            numbers.append(number)
        seen.add(content)
        last = initial
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    marks = "".join(marks)
    return gaps, *counts.values(), *(short_edits if len(marks) <= 32 else cheapest_edits)(marks)


def apply_edits(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of the turns that a repair leaves."""
    turns, before = iter(turns), ""
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLE["a" if before == "u" else "u"]
        before = role[:1]
        yield letter, role, text


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def in_batches(found: Iterable[tuple], schema: pa.StructType) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded length from an endless supply of rows."""
    waiting, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], names=[f.name for f in schema])

    for row in found:
        waiting.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(waiting) == BATCH_ROWS or size > 4_000_000:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def by_conversation(df: DataFrame, order: list[str], columns: list[str], per_conversation, schema: str) -> DataFrame:
    """Rows that ``per_conversation`` makes from each conversation's rows, which it gets as a stream in order."""
    kind = struct_type(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows(batches), itemgetter(0))
        yield from in_batches((row for key, turns in groups for row in per_conversation(key, turns)), kind)

    ordered = df.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return ordered.select("conv_id", *columns).mapInArrow(run, schema)


def prepared(conversations: DataFrame) -> DataFrame:
    """The needed columns without NULL roles and texts, and a hash of what a turn says."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("content"))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: the faults of its turns and the cheapest edits that repair it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken
    by number, NULL first; turns of one number by a hash of role and text. A turn counts under its
    first fault: ``blank`` (nothing but white space, or NULL), ``duplicate`` (said before
    by the same role), ``truncated`` (no final ``.``, ``!`` or ``?``). ``gaps`` counts
    missing turn numbers, ``illegal`` neighbours whose roles can't follow each other.
    ``audit`` has a letter for each edit: Keep, Delete, Insert or Rerole. A NULL role is an unknown role, and rows
    with a NULL ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns = prepared(conversations)
    identity = turns.schema["conv_id"].dataType.simpleString()
    facts = turns.select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        "content",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    columns = ["turn", "initial", "content", "blank", "truncated"]
    return by_conversation(facts, ["turn", "content"], columns, lambda key, turns: [(key, *findings(turns))], f"conv_id {identity}, {FINDINGS}")


def edited(conversations: DataFrame, repairs: DataFrame, per_conversation, schema: str) -> DataFrame:
    """Rows from each conversation's findings and repaired turns; the texts are shuffled once and never gathered."""
    names = repairs.columns[1:]
    plans = repairs.select("conv_id", F.struct(*names).alias("found"))
    both = plans.unionByName(prepared(conversations), allowMissingColumns=True).withColumn("later", F.col("found").isNull())
    identity = repairs.schema["conv_id"].dataType.simpleString()

    def run(key, stream: Iterator[tuple]) -> Iterator[tuple]:
        found = next(stream)[1]
        return per_conversation(key, found, apply_edits(found["audit"], (row[2:] for row in stream)))

    return by_conversation(both, ["later", "turn", "content"], ["found", "role", "text"], run, f"conv_id {identity}, {schema}")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``find_repairs``: ``conv_id, turn, role, text, edit``, numbered from 0."""

    def turns(key, found: dict, left: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, n, role, text, edit) for n, (edit, role, text) in enumerate(left))

    return edited(conversations, repairs, turns, "turn bigint, role string, text string, edit string")


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """``repairs`` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines for comparing runs."""

    def digest(key, found: dict, left: Iterator[tuple]) -> Iterator[tuple]:
        whole, joint = sha256(), ""
        for _, role, text in left:
            whole.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        yield key, *found.values(), whole.hexdigest()

    return edited(conversations, repairs, digest, f"{FINDINGS}, repaired_sha256 string")
