"""Conversation repair against a search through all edits; the turns are made up for the tests."""

import re
from hashlib import sha256
from itertools import product

from riskloom.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(turns):
    """The cheapest edits, first in ASCII order, among all that keep, rerole or delete each turn and insert up to two at each place."""
    best = (99, "")
    paths = {(0, "", "")}
    for turn in [*turns, None]:
        for _ in range(2):
            paths |= {(c + 2, edits + "I", roles + r) for c, edits, roles in paths for r in "ua"}
        if turn:
            extra = turn.isupper()
            after = {(c + 3, e + "D", r) for c, e, r in paths}
            if turn != "-":
                after |= {(c + extra, e + "K", r + turn.lower()) for c, e, r in paths}
                after |= {(c + 2 + extra, e + "R", r + to) for c, e, r in paths for to in "ua"}
            # What can no longer become sound, or costs more than deleting everything, goes.
            paths = {p for p in after if re.fullmatch(r"s?(ua)*u?", p[2]) and p[0] <= 3 * len(turns)}
    for cost, edits, roles in paths:
        if SOUND.fullmatch(roles):
            best = min(best, (cost, edits))
    return best


def test_edits_equal_a_search_through_all_edits():
    for n in range(5):
        for turns in product("suaxUA-S", repeat=n):
            assert repair.cheapest_edits("".join(turns)) == all_edits(turns), turns


def test_long_conversation():
    cost, edits = repair.cheapest_edits("ua" * 2_000 + "u" + "ua" * 2_000)
    assert (cost, len(edits)) == (2, 8_002) and edits.count("I") == 1


# Invented turns: number, role, text.
TURNS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hello."), (2, "assistant", "Hello!")],
    2: [(0, "user", "And then?"), (0, "user", "And then?"), (3, "assistant", "It went on")],
    3: [(5, "assistant", "  "), (None, None, None)],
    4: [(2, "tool", "Done."), (7, "assistant", "All right.\n")],
    None: [(0, "user", "Who am I?")],
}


def frame(spark):
    rows = [(key, *turn) for key, turns in TURNS.items() for turn in reversed(turns)]
    return spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS content", "2 AS found")


def test_findings_repaired_turns_and_digests(spark):
    turns = frame(spark)
    repairs = repair.find_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in repairs.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (4, 0, 0, 0, 1, 2, "RK"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    want = {
        1: ["system:Be brief.", "user:Hello.", "assistant:Hello!"],
        2: ["user:And then?", "assistant:It went on"],
        3: [],
        4: ["user:Done.", "assistant:All right.\n"],
        None: ["user:Who am I?", "assistant:"],
    }
    got = {key: [] for key in TURNS}
    for r in repair.repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        assert r.turn == len(got[r.conv_id])
        got[r.conv_id].append(f"{r.role}:{r.text}")
    assert got == want
    digests = {r.conv_id: r.repaired_sha256 for r in repair.repaired_digests(turns, repairs).collect()}
    assert digests == {key: sha256("\n".join(lines).encode()).hexdigest() for key, lines in want.items()}


def test_empty_table(spark):
    turns = frame(spark).limit(0)
    repairs = repair.find_repairs(turns)
    assert repairs.count() == repair.repaired_turns(turns, repairs).count() == repair.repaired_digests(turns, repairs).count() == 0
