"""Finds credentials in text with one automaton for all rules.

All rules are compiled to a single minimal automaton that reads each text once,
byte by byte, and stops where some rule has matched. Only there, a backward
automaton finds the leftmost start and a forward one the longest end.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emocascade.llm.automaton import DEAD, Automaton, compile_patterns
from emocascade.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``head`` followed by ``value``; the value has ``least`` bytes or more.

    Matches are leftmost and as long as possible. A match whose value is too short is
    dropped, but later matches of the rule still start after it. (Lengths are checked
    here because long counted repeats of several rules would multiply the states.)
    If ``tail`` follows, it belongs to the match; texts are not searched for it.
    """

    kind: str
    head: str
    value: str
    least: int = 0
    any_case: bool = False
    tail: str = ""


#: Assigned passwords and tokens, cloud access keys, long hexadecimal strings; then tokens
#: of code hosts and chat services, signed web tokens, and private keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
        True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]+", 16),
    Rule("hex", "", "[0-9a-f]{8,}", 24),
)
#: What follows the first line of a private key: all up to its last line. If that is missing,
#: header fields and long base64 lines, and one shorter piece of base64 after them.
KEY_BODY = (
    r"(-{0,4}[\x00-\x2C\x2E-\xFF])*-----END ([A-Z]+ )*PRIVATE KEY-----"
    r"|(GAP*[A-Za-z]+-[A-Za-z]+:[\x20-\x7E]*)*(GAP*BASE{32,})+(GAP+BASE+)?"
).replace("GAP", r"[\x00-\x2A\x2C\x2E\x3A-\x3C\x3E-\x40\x5B-\x60\x7B-\xFF]").replace("BASE", "[A-Za-z0-9+/=]")
RULES = (
    *BASE_RULES,
    Rule("host", "gh[opsur]_", "[A-Za-z0-9]+", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("signed", "eyJ", "[A-Za-z0-9_.-]+", 40),
    Rule("key", "-----BEGIN ([A-Z]+ )*", "PRIVATE KEY-----", tail=KEY_BODY),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"


class Scanner:
    """The compiled rules. ``spans`` gives ``(start, rule, end)`` in bytes, by start, then rule."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        every = compile_patterns([(r.head + r.value, r.any_case) for r in rules], anywhere=True)
        # A state is the list of its following states, with the matching rules at the end.
        states: list[list] = [[] for _ in every.table]
        for state, row, accepts in zip(states, every.table.tolist(), every.accepts.tolist()):
            state.extend(states[s] for s in row)
            state.append([i for i in range(len(rules)) if accepts >> i & 1])
        self.start = states[every.start]
        self.back = [compile_patterns([(r.head + r.value, r.any_case)], backward=True) for r in rules]
        self.whole = [compile_patterns([(f"{r.head}{r.value}({r.tail})?", r.any_case)]) for r in rules]
        self.head = [compile_patterns([(r.head, r.any_case)]) for r in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        found, done = [], [0] * len(self.rules)
        state = self.start
        for at, byte in enumerate(data, 1):
            state = state[byte]
            if state[256]:
                for i in state[256]:
                    if at <= done[i]:
                        continue
                    start = at - _longest(self.back[i], reversed(data[done[i] : at]))
                    if start < at:
                        done[i] = start + _longest(self.whole[i], _from(data, start))
                        value = start + _longest(self.head[i], _from(data, start))
                        if done[i] - value >= self.rules[i].least:
                            found.append((start, i, done[i]))
        return sorted(found)


def _from(data: bytes, start: int):
    return (data[i] for i in range(start, len(data)))


def _longest(automaton: Automaton, data) -> int:
    """The length of the longest match from the first byte on, 0 if there is none."""
    table, accepts, state, best = automaton.table, automaton.accepts, automaton.start, 0
    for at, byte in enumerate(data, 1):
        state = table[state, byte]
        if state == DEAD:
            break
        if accepts[state]:
            best = at
    return best


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once in each worker process."""
    return Scanner(rules)


def text_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all matches, in characters, end exclusive. NULL counts as empty."""
    data = (text or "").encode()
    spans = _scanner(rules).spans(data)
    if spans and len(data) != len(text):
        spans = [(len(data[:a].decode()), i, len(data[:b].decode())) for a, i, b in spans]
    return [(rules[i].kind, a, b) for a, i, b in spans]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (exclusive, in characters) of every match.

    They are ordered by start, then by rule. Texts without matches, NULL and empty
    ones have an empty array. An earlier ``secrets`` column is replaced.
    """

    @F.arrow_udf(SPANS)
    def scan(text: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in text_secrets(t.as_py(), rules)] for t in text]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(span))

    return docs.withColumn("secrets", scan("text"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every match in ``text`` replaced by ``mark``; overlapping matches become one mark.

    NULL texts stay NULL, other columns stay as they are, and repeated rows give repeated results.
    """

    @F.arrow_udf("string")
    def redact(text: pa.Array) -> pa.Array:
        return pa.array([_redacted(t.as_py(), rules, mark) for t in text], pa.string())

    return docs.withColumn("text", redact("text"))


def _redacted(text: str | None, rules: tuple[Rule, ...], mark: str) -> str | None:
    parts, done = [], 0
    for _, start, end in text_secrets(text, rules):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of the base rules' matches and the places of all matches."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*some: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*some))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
