"""Compiles regular expressions to minimal deterministic automata over bytes.

Understood are literals, ``[...]`` classes, ``\\xHH`` and other escaped characters,
groups, ``|``, and the repeats ``? * + {n} {n,}``. A pattern becomes a graph of
states joined by byte sets, subset construction makes it deterministic, and
merging states that nothing can tell apart makes it minimal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEAD = 0


class _Parser:
    """Reads a pattern into nested tuples: ``set``, ``cat``, ``alt`` and ``rep`` nodes."""

    def __init__(self, pattern: str, any_case: bool):
        self.text, self.at, self.any_case = pattern, 0, any_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("rep", part, *self.repeat())
            parts.append(part)
        return ("cat", parts)

    def repeat(self) -> tuple[int, int | None]:
        sign = self.take()
        if sign != "{":
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at : end].partition(",")
        self.at = end + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def atom(self) -> tuple:
        sign = self.take()
        if sign == "(":
            inner = self.alternatives()
            self.take()
            return inner
        if sign == "[":
            codes: set[int] = set()
            while self.peek() != "]":
                low = high = self.code(self.take())
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.code(self.take())
                codes |= set(range(low, high + 1))
            self.take()
            return self.byte_set(codes)
        return self.byte_set({self.code(sign)})

    def code(self, sign: str) -> int:
        if sign == "\\":
            sign = self.take()
            if sign == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(sign)

    def byte_set(self, codes: set[int]) -> tuple:
        if self.any_case:
            letters = {c ^ 32 for c in codes if chr(c).isascii() and chr(c).isalpha()}
            codes = codes | letters
        return ("set", frozenset(codes))


class _Graph:
    """States with free steps and steps on byte sets."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int, backward: bool) -> int:
        """Adds a pattern from ``start`` on and returns its last state."""
        kind, body = node[0], node[1]
        if kind == "set":
            end = self.state()
            self.steps[start].append((body, end))
            return end
        if kind == "cat":
            for part in reversed(body) if backward else body:
                start = self.add(part, start, backward)
            return start
        if kind == "alt":
            end = self.state()
            for part in body:
                self.free[self.add(part, start, backward)].append(end)
            return end
        low, high = node[2:]
        for _ in range(low):
            start = self.add(body, start, backward)
        end = self.state()
        self.free[start].append(end)
        if high is None:
            self.free[self.add(body, end, backward)].append(end)
            return end
        for _ in range(high - low):
            start = self.add(body, start, backward)
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        open_states = list(states)
        while open_states:
            for s in self.free[open_states.pop()]:
                if s not in states:
                    states.add(s)
                    open_states.append(s)
        return frozenset(states)


class Automaton(NamedTuple):
    """``table[state, byte]`` is the next state; ``accepts[state]`` has bit ``i`` for pattern ``i``."""

    table: np.ndarray
    accepts: np.ndarray
    start: int


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False, backward: bool = False) -> Automaton:
    """One automaton for all ``(pattern, any_case)``.

    ``anywhere`` lets matches start at every byte, else only at the first.
    ``backward`` reads texts from right to left. State ``DEAD`` has no way on.
    """
    graph = _Graph()
    root = graph.state()
    ends = {}
    for i, (pattern, any_case) in enumerate(patterns):
        start = graph.state()
        graph.free[root].append(start)
        ends[graph.add(_Parser(pattern, any_case).alternatives(), start, backward)] = i
    kinds = {}
    sets = sorted({codes for steps in graph.steps for codes, _ in steps}, key=sorted)
    byte_kind = [kinds.setdefault(tuple(b in codes for codes in sets), len(kinds)) for b in range(256)]
    samples = [byte_kind.index(k) for k in range(len(kinds))]

    first = graph.closure({root})
    known, todo, rows = {frozenset(): DEAD, first: 1}, [frozenset(), first], []
    for states in todo:
        row = []
        for byte in samples:
            after = {end for s in states for codes, end in graph.steps[s] if byte in codes}
            following = graph.closure(after | {root} if anywhere and states else after)
            if following not in known:
                known[following] = len(known)
                todo.append(following)
            row.append(known[following])
        rows.append(row)
    accepts = np.array([sum(1 << ends[s] for s in states if s in ends) for states in todo], np.int64)
    return _minimal(np.array(rows), accepts, np.array(byte_kind))


def _minimal(rows: np.ndarray, accepts: np.ndarray, byte_kind: np.ndarray) -> Automaton:
    """Splits states by what they accept and where they lead, until no split is left."""
    count, part = 0, np.unique(accepts, return_inverse=True)[1]
    while part.max() + 1 > count:
        count = part.max() + 1
        part = np.unique(np.column_stack((part, part[rows])), axis=0, return_inverse=True)[1].ravel()
    names = np.unique(part, return_index=True)[1]
    order = np.concatenate(([part[DEAD]], np.delete(np.arange(count), part[DEAD])))
    number = np.argsort(order)
    return Automaton(number[part[rows[names[order]]]][:, byte_kind], accepts[names[order]], int(number[part[1]]))
