"""Passage and string removal against brute force, on rows made for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from emocascade.llm.substring_dedup import remove_repeated_passages
from emocascade.llm.suffix_dedup import remove_repeated_strings


def without_repeats(texts: list, length: int) -> list[tuple]:
    """The kept units and the removed ones' marks, by comparing every window."""
    seen = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[tuple(t[i : i + length])] > 1:
                gone[i : i + length] = [True] * length
        out.append(([u for u, g in zip(t, gone) if not g], gone))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts invented for the test: copies, edited copies, shared passages, periodic text and odd rows."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "kämnprs" for b in ("o", "ei", "au", "yé")]
    some = lambda n: [pick.choice(words) for _ in range(n)]
    shared, texts = some(60), []
    for _ in range(12):
        texts.append(" ".join(some(pick.randint(0, 40)) + shared[pick.randint(0, 9) : pick.randint(40, 60)] + some(20)))
    base = some(90)
    for _ in range(6):
        edited = list(base)
        edited[pick.randrange(90)] = "edited"
        texts.append("\n".join(edited))
    texts += [" ".join(base), " ".join(base), "so " * 70, "la li lo " * 30, "", None, " \t\n", "x", " ".join(some(50))]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, texts[1]), (None, None), (3, "another text with a repeated id " * 3)]


def test_passages(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS spans")
    got = sorted(map(tuple, remove_repeated_passages(docs, window=12, anchor=3).collect()), key=repr)
    split = [(t or "").encode().split() for _, t in rows]
    want = [
        (i, b" ".join(kept).decode(), len(words), sum(gone))
        for (i, _), words, (kept, gone) in zip(rows, split, without_repeats(split, 12))
    ]
    assert got == sorted(want, key=repr)


def test_strings(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS spans")
    got = [(r[0], hashlib.sha256(r[1]).hexdigest(), *r[2:]) for r in remove_repeated_strings(docs, 50, 8).collect()]
    data = [(t or "").encode() for _, t in rows]
    want = []
    for (i, _), text, (kept, gone) in zip(rows, data, without_repeats(data, 50)):
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want.append((i, hashlib.sha256(bytes(kept)).hexdigest(), len(text), sum(gone), runs))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == remove_repeated_strings(docs).collect() == []
