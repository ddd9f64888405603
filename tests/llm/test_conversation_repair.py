"""Conversation repair against a search over all edits, on chats made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from emocascade.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report, with_faults

#: Made-up turns: sound ones, unfinished ones, blank ones and an unknown role.
ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Fine.", "Why?", "it breaks off", " \t", "", "Done! "]


def first_cheapest(turns: list) -> tuple[int, str]:
    """Tries edits in order of cost and then letters, until the roles fit."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [(2, "I", i, r) for r in "ua"]
        if i < len(turns):
            role, _, fault = turns[i]
            steps.append((3, "D", i + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = int(fault is not None)
                steps.append((extra, "K", i + 1, role[:1] or "?"))
                steps += [(2 + extra, "R", i + 1, r) for r in "ua"]
        for more, edit, at, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, at, roles + role))


def test_cheapest_edits():
    pick = random.Random(4)
    for _ in range(600):
        turns = with_faults([(pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(pick.randint(0, 6))])
        assert cheapest_edits(turns) == first_cheapest(turns), turns


def test_long_conversation():
    """Prices kept from one starting point to the next keep the work in line with the length."""
    turns = with_faults([("user", f"Question {i}.") for i in range(20_000)])
    cost, edits = cheapest_edits(turns)
    assert (cost, len(edits)) == (20_000, 20_000) and set(edits) == {"K", "R"}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Hi!"),
        (1, 3, "user", "What now"),
        (1, 4, "assistant", "Hi!"),
        (2, None, None, None),
        (2, 5, "assistant", "Fine."),
        (2, 5, "assistant", "Fine."),
        (3, 1, "user", " "),
    ]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "2 AS turns")


def test_conversations(spark, turns):
    others = spark.createDataFrame([(3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns, others).collect()}
    assert got == {
        1: (1, 0, 1, 1, 0, 6, "KKDD", [("user", "Hello."), ("assistant", "Hi!")]),
        2: (0, 1, 1, 0, 2, 8, "DIKD", [("user", ""), ("assistant", "Fine.")]),
        3: (0, 1, 0, 0, 0, 3, "D", []),
        4: (0, 0, 0, 0, 0, 0, "", []),
    }


def test_digest_and_empty_table(spark, turns):
    got = repair_report(turns.where("conv_id = 3")).selectExpr("repaired_sha256 = sha2('', 256)").collect()
    assert got[0][0]
    assert repair_conversations(turns.where("false")).collect() == []
