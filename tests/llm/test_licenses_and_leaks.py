"""Licence notices and benchmark leaks in texts made for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from emocascade.llm.decontamination import (
    LEAST_SHARE,
    LEAST_WORDS,
    align,
    drop_leaks,
    find_leaks,
    find_passages,
    find_seeds,
    highest_score,
    pair_up,
)
from emocascade.llm.license_scan import PHRASES, TEMPLATES, document_licenses, scan_licenses


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase in PHRASES:
        want = phrase.text.split()
        found += [(i, phrase.label) for i in range(len(words)) if words[i : i + len(want)] == want]
    return len(words), found


def test_phrases_match_brute_force(spark, tmp_path):
    pick = random.Random(1)
    parts = ["under the", "MIT License", "mit", "Apache License,", "Version 2.0", "CC BY-NC", "cc by", "nc", "é", "word", "\n"]
    rows = [(i, " ".join(pick.choices(parts, k=pick.randint(0, 30)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "x " * 30_000 + "cc-by-nc"), rows[4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS label")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        n_words, found = base_places(texts[r.doc_id])
        starts = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want = (n_words, len(found), min(starts, default=None), max(starts, default=None), labels)
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_edited_license_text(spark):
    text = next(t.text for t in TEMPLATES if t.label == "bsd").replace("binary forms", "compiled or binary forms")
    docs = spark.createDataFrame([(1, f"Some code. {text}."), (2, "Use in source and binary forms.")], "doc_id long, text string")
    got = {r.doc_id: [(s.label, s.first) for s in r.spans] for r in scan_licenses(docs).collect()}
    assert got == {1: [("bsd", 2)], 2: []}
    assert scan_licenses(docs.where("false")).count() == 0


def test_overlapping_licences(spark):
    notice = "It is licensed under the GNU {}General Public License version 3."
    rows = [(1, notice.format("")), (2, notice.format("Lesser ")), (3, notice.format("") + " Other parts: " + notice.format("Lesser "))]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [s.label for s in r.spans] for r in got} == {1: ["gpl"], 2: ["lgpl"], 3: ["gpl", "lgpl"]}


def test_alignment_matches_the_full_table():
    random_ = np.random.default_rng(3)
    for _ in range(100):
        a, b = random_.integers(0, 4, 12), random_.integers(0, 4, 9)
        h = np.zeros((10, 13), int)
        for i in range(9):
            for j in range(12):
                h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[j] == b[i] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert align(a, b) == h.max() <= highest_score(a, b)


def test_leaks(spark):
    pick = random.Random(8)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    some = lambda n: [pick.choice(words) for _ in range(n)]
    items = [some(30) for _ in range(20)]
    rows, want = [], set()
    for i in range(120):
        text = some(pick.randint(0, 300))
        if i % 4 == 0:
            leaked = list(items[i % 20])
            for k in pick.sample(range(30), 3):
                leaked[k] = "changed"
            text[50:50] = leaked
            want.add((i, i % 20))
        rows.append((i, " ".join(text).capitalize()))
    rows += [(200, None), (201, ""), (None, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS first")
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (98, None), (99, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == want
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(want)
    assert find_leaks(docs, bench.where("false")).count() == find_leaks(docs.where("false"), bench).count() == 0


def test_lone_edited_and_partial_copies(spark):
    """Copies made up for the test: words changed all over an item, and half of an item."""
    pick = random.Random(5)
    some = lambda kind, n: [f"{kind}{pick.randrange(10**6)}" for _ in range(n)]
    items = [some("a", 30), some("b", 30), some("c", 60)]
    rows = []
    for i, changed in enumerate([(6, 12, 18, 24), (4, 8, 12, 16, 20, 25)]):
        copy = ["changed" if k in changed else word for k, word in enumerate(items[i])]
        rows.append((i, " ".join(some("x", 50) + copy + some("x", 50))))
    rows.append((2, " ".join(some("x", 50) + items[2][:30] + some("x", 50))))
    rows.append((3, " ".join(some("x", 50) + items[2][:8] + some("x", 50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [r.doc_id for r in drop_leaks(docs, bench).collect()] == [3]


def test_phrase_of_all_items_and_texts(spark):
    """Texts made up for the test: all hold one phrase, and some an edited copy that keeps no other n-gram."""
    pick = random.Random(11)
    some = lambda n: [f"{pick.choice('abc')}{pick.randrange(3000)}" for _ in range(n)]
    phrase = "which of the following is".split()
    items = [phrase + some(pick.randint(12, 40)) for _ in range(40)]
    texts = []
    for i in range(160):
        text = some(30) + phrase + some(60)
        if i % 8 == 0:
            # Every fourth word after the phrase is changed: runs of three are left.
            text[30:35] = [w if k < 6 or k % 4 else "changed" for k, w in enumerate(items[i // 8])]
        texts.append(text)
    number = {w: k for k, w in enumerate({w for t in items + texts for w in t})}
    coded = lambda t: np.array([number[w] for w in t])
    want = set()
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            score = align(coded(text), coded(item))
            if score >= LEAST_SHARE * len(item) or score >= LEAST_WORDS:
                want.add((i, j))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate([*items, items[0]])], "item_id long, text string")
    repeated = {(i, 40) for i, j in want if j == 0}
    assert len(want) >= 15 and {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == want | repeated

    seeds = find_seeds(bench.where("item_id < 40").selectExpr("item_id AS item", "text"))
    pairs = pair_up(find_passages(docs, seeds).selectExpr("*", "doc_id AS place"), seeds)
    assert len(want) <= pairs.count() < len(texts) * len(items) / 5
