"""Periodic runs against a search that tries every stretch, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from emocascade.llm.periodic_runs import collapse_periodic_runs, run_report, scan_lags, split_by_frequency


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, by trying all periods from small to large."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapsed(words: list, runs: list) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts invented for the test: few different words, planted runs, nested runs and odd rows."""
    pick = random.Random(3)
    texts = []
    for size in (2, 3, 5, 40):
        texts += [" ".join(f"w{pick.randrange(size)}" for _ in range(pick.randint(10, 160))) for _ in range(25)]
    for _ in range(30):
        phrase = [f"é{pick.randrange(9)}" for _ in range(pick.randint(1, 12))]
        filler = [f"x{pick.randrange(99)}" for _ in range(20)]
        texts.append("\n".join(filler + (phrase * 9)[: pick.randint(10, 80)] + filler[::-1] + phrase * 2))
    texts += ["ha " * 500, ("ha " * 9 + "so ") * 9, " ".join(map(str, range(300))) + " " + " ".join(map(str, range(300)))]
    texts += ["", None, " \t\n", "x", "Ha ha " * 6, "a " * 11, "a b " * 12]
    rows = list(enumerate(texts))
    return [*rows, rows[0], (None, texts[1]), (None, None)]


def test_runs_and_collapsed_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "'x' AS kept_text")
    got = [(r.doc_id, r.kept_text, [tuple(x) for x in r.runs]) for r in collapse_periodic_runs(docs).collect()]
    want = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words, 12)
        want.append((i, collapsed(words, runs), runs))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(len(runs) for _, _, runs in want) > 50


def test_report_names_the_leftmost_of_the_longest_runs(spark):
    texts = [(1, "a b c " * 5 + "x " + "d e f " * 5), (2, "plain words"), (3, None)]
    got = {r.doc_id: r for r in run_report(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 15, 3, 5000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[3].runs_sha256 == got[3].collapsed_sha256


def test_prose_leaves_nothing_to_scan():
    """A text that says everything once is split away, and one long run is kept whole."""
    values = np.concatenate((np.arange(5000), np.tile(np.arange(9000, 9020), 50), np.arange(6000, 9000))).astype(np.uint64)
    left = split_by_frequency(values, np.array([0, len(values)]))
    assert (left.starts.tolist(), left.ends.tolist()) == ([5000], [6000])


def test_long_periodic_text_is_scanned_quickly():
    values = np.tile(np.arange(7), 60_000).astype(np.uint64)
    runs = scan_lags(values, split_by_frequency(values, np.array([0, len(values)])))
    assert [x.tolist() for x in runs] == [[0], [len(values)], [7]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_periodic_runs(docs).collect() == run_report(docs).collect() == []
