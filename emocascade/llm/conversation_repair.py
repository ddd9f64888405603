"""Repairs the structure of chat conversations by the cheapest edits, found by an auction.

A sound conversation starts with at most one system turn and then alternates
between user and assistant, ending with the assistant. The turns of a conversation and
the state that the repaired text has reached form a lattice; keeping, re-labelling,
deleting and inserting turns are its arcs, with small whole costs.

The auction algorithm for shortest paths gives every node a price that never exceeds
its distance to the end. A path starts at one node. If an arc at its end is *tight* (its cost
and the price behind it add up to the node's own price), the path is extended by
it; else the node's price rises to the least such sum and the path contracts by
one node. Once the path reaches a node of known distance, all prices along it are exact.
Starting points are taken from the end of the conversation to its beginning, and
prices are kept, so paths stay short and the work grows with the length alone. At last, exactly the tight arcs lie on
cheapest repairs, and following the least letter among them yields the first of
these in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RELABEL = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RELABEL: 2}
TRUNCATED_COST = 1

#: States of a repaired conversation, each with the role that an edit can add next.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: The state after a turn, by the state before it and the initial of the turn's role.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = " \t\n\v\f\r"


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None


class Arc(NamedTuple):
    edit: str
    cost: int
    to: int


def with_faults(turns: Sequence[tuple[str, str]]) -> list[Turn]:
    """Each turn with its first fault: a blank text, an earlier equal turn, or a text that breaks off."""
    seen, out = set(), []
    for role, text in turns:
        solid = text.rstrip(_SPACE)
        fault = None
        if not solid:
            fault = BLANK
        elif (role, text) in seen:
            fault = DUPLICATE
        elif solid[-1] not in ".!?":
            fault = TRUNCATED
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def _arcs(turns: Sequence[Turn]) -> list[list[Arc]]:
    """The lattice: node ``4 * i + state`` stands before turn ``i``; arcs are in the order of their letters."""
    arcs = []
    for i in range(len(turns) + 1):
        for state in range(4):
            added = AFTER[state, NEXT_ROLE[state][0]]
            insert = Arc(INSERT, COST[INSERT], 4 * i + added)
            if i == len(turns):
                arcs.append([insert])
                continue
            turn, after = turns[i], 4 * (i + 1)
            out = [Arc(DELETE, COST[DELETE], after + state), insert]
            if turn.fault not in (BLANK, DUPLICATE):
                extra = TRUNCATED_COST if turn.fault else 0
                kept = AFTER.get((state, turn.role[:1]))
                if kept is not None:
                    out.append(Arc(KEEP, COST[KEEP] + extra, after + kept))
                out.append(Arc(RELABEL, COST[RELABEL] + extra, after + added))
            arcs.append(out)
    return arcs


def auction_prices(arcs: Sequence[Sequence[Arc]], ends: Sequence[int]) -> list[int]:
    """The distance of every node of the lattice to the nearest of ``ends``."""
    prices, exact = [0] * len(arcs), [False] * len(arcs)
    for end in ends:
        exact[end] = True
    for layer in reversed(range(0, len(arcs), 4)):
        # Every way on from here passes the next layer, whose least price therefore bounds these.
        prices[layer : layer + 4] = [min(prices[layer + 4 : layer + 8], default=0)] * 4
        for origin in reversed(range(layer, layer + 4)):
            path = [origin]
            while not exact[path[-1]]:
                node = path[-1]
                bid, to = min((arc.cost + prices[arc.to], arc.to) for arc in arcs[node])
                if bid > prices[node]:
                    prices[node] = bid
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(to)
            for node in path:
                exact[node] = True
    return prices


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its edits' letters; the first in order among equally cheap ones."""
    arcs = _arcs(turns)
    last = 4 * len(turns)
    ends = [last + state for state in COMPLETE]
    prices = auction_prices(arcs, ends)
    node, edits = START, []
    while node not in ends:
        arc = next(arc for arc in arcs[node] if arc.cost + prices[arc.to] == prices[node])
        edits.append(arc.edit)
        node = arc.to
    return prices[START], "".join(edits)


def apply_edits(turns: Sequence[Turn], edits: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that ``edits`` leave; inserted turns have empty texts."""
    state, rest, out = START, iter(turns), []
    for edit in edits:
        turn = Turn("", "", None) if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = turn.role if edit == KEEP else NEXT_ROLE[state]
        out.append((role, turn.text))
        state = AFTER[state, role[0]]
    return out


def missing_turns(numbers: Sequence[int | None]) -> int:
    """How many numbers between the smallest and the largest turn are absent."""
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, audits, repaired = [], [], []
        for given in batch.column("turns").to_pylist():
            turns = with_faults([(t["role"], t["text"]) for t in given])
            faults = [t.fault for t in turns]
            initials = [t.role[:1] for t in turns]
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
            cost, edits = cheapest_edits(turns)
            counts = [faults.count(name) for name in (BLANK, DUPLICATE, TRUNCATED)]
            rows.append((missing_turns([t["turn"] for t in given]), *counts, illegal, cost))
            audits.append(edits)
            repaired.append([{"role": role, "text": text} for role, text in apply_edits(turns, edits)])
        numbers = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(_COUNTS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *numbers, pa.array(audits, pa.string()), pa.array(repaired, pa.list_(_TURN))],
            names=["conv_id", *_COUNTS, "audit", "repaired"],
        )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``), with its repair.

    Turns are taken by number, NULL first, and by role and text where numbers are equal.
    A NULL role or text counts as one space. ``gaps`` counts absent turn numbers;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal``
    neighbours whose roles can't follow each other. ``audit`` has one letter for each
    edit (keep, re-label, delete, insert), ``cost`` their total cost, and ``repaired``
    the resulting turns. Blank and repeated turns are always deleted. Roles go by their
    first letter; turns of other roles than system, user and assistant are re-labelled or
    deleted. ``conversations`` may name further ``conv_id``: those without turns have
    zeros, no edits and no turns. A conversation is one training text and is repaired in
    one task. Other columns are not used.
    """
    space = F.lit(" ")
    turn = F.struct("turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    key = rows.schema["conv_id"].dataType.simpleString()
    return listed.mapInArrow(
        _repair, f"conv_id {key}, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    )


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, the cheapest repair, and a digest of the repaired turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    found = repair_conversations(turns, conversations)
    return found.select("conv_id", *_COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
