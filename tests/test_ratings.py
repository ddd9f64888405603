"""Rater reliability, calibration and spread answers against plain Python, on rows made for the tests."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest

from emocascade.operators.answers import spread_answers
from emocascade.operators.isotonic import isotonic_steps, pooled
from emocascade.operators.spelling import spelling_suggestions
from emocascade.sources.versions import add_periods, load_version, version_changes


def em_rates(votes: list[tuple]) -> dict:
    """``{rater: (n, sensitivity, specificity)}`` of one label, by the same rounds on plain dictionaries."""
    items, raters = defaultdict(list), defaultdict(list)
    for item, rater, vote in votes:
        items[item].append((rater, vote))
        raters[rater].append((item, vote))
    t = {i: sum(v for _, v in given) / len(given) for i, given in items.items()}
    while True:
        prior = sum(t.values()) / len(t)
        rates = {}
        for rater, given in raters.items():
            fits = sum(t[i] for i, _ in given)
            hits = sum(t[i] for i, v in given if v)
            rejections = sum(1 - t[i] for i, v in given if not v)
            rates[rater] = len(given), (1 + hits) / (2 + fits), (1 + rejections) / (2 + len(given) - fits)
        new = {}
        for i, given in items.items():
            yes, no = prior, 1 - prior
            for rater, v in given:
                _, sensitivity, specificity = rates[rater]
                yes *= sensitivity if v else 1 - sensitivity
                no *= 1 - specificity if v else specificity
            new[i] = yes / (yes + no)
        moved = max(abs(new[i] - t[i]) for i in t)
        t = new
        if moved <= 0.001:
            return rates


def test_isotonic_steps(spark):
    pick = random.Random(7)
    rows = [("joy", x / 50, int(pick.random() < x / 70)) for x in (pick.randrange(50) for _ in range(900))]
    rows += [("grief", 0.5, 0), ("grief", 0.5, 1), ("love", 0.1, 1), ("love", 0.2, 0)]
    got = defaultdict(list)
    outcomes = spark.createDataFrame(rows, "label string, p double, y int").repartition(7)
    for r in sorted(isotonic_steps(outcomes).collect()):
        got[r.label].append(tuple(r)[1:])
    assert got["grief"] == [(1, 0.5, 0.5, 2, 1, 0.5)] and got["love"] == [(1, 0.1, 0.2, 2, 1, 0.5)]
    # The least-squares fit at a value is the largest of the smallest means of the ranges around it.
    values = sorted({p for label, p, _ in rows if label == "joy"})
    mean = lambda a, b: (lambda ys: sum(ys) / len(ys))([y for label, p, y in rows if label == "joy" and a <= p <= b])
    for p in values:
        fit = max(min(mean(a, b) for b in values if b >= p) for a in values if a <= p)
        assert [share for _, low, high, _, _, share in got["joy"] if low <= p <= high] == [pytest.approx(fit)]
    assert [step for step, *_ in got["joy"]] == list(range(1, len(got["joy"]) + 1))
    assert pooled([(0.1, 0.1, 2, 1), (0.2, 0.2, 4, 2)]) == [(0.1, 0.2, 6, 3)]


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling(spark):
    pick = random.Random(8)
    words = sorted({"".join(pick.choice("abé𝒳") for _ in range(pick.randint(1, 6))) for _ in range(700)})
    known = {w: pick.randrange(4) for w in words[::2]}
    unknown = [*words[1::2], "nothinglikeit"]
    got = spelling_suggestions(
        spark.createDataFrame([(w,) for w in unknown], "word string"), spark.createDataFrame(list(known.items()), "word string, n_docs long")
    )
    want = {w: sorted((k for k in known if one_error(w, k)), key=lambda k: (-known[k], k)) for w in unknown}
    assert {r.word: r.suggestions for r in got.collect()} == want


def spread(texts: dict, answers: dict, size: int) -> dict:
    """The same rounds on plain dictionaries."""
    n_words = len({w for words in texts.values() for w in words})
    weights = {k: answers.get(k, [0.0] * size) for k in texts}
    while True:
        total = [sum(w[e] for w in weights.values()) for e in range(size)]
        seen = defaultdict(lambda: [0.0] * size)
        for k, words in texts.items():
            for w in words:
                seen[w] = [a + b for a, b in zip(seen[w], weights[k])]
        in_words = [sum(s[e] for s in seen.values()) for e in range(size)]
        moved = 0.0
        for k in texts.keys() - answers.keys():
            new = [
                (total[e] + 1) / (sum(total) + size) * math.prod((seen[w][e] + 1) / (in_words[e] + n_words) for w in texts[k])
                for e in range(size)
            ]
            new = [x / sum(new) for x in new]
            moved = max(moved, *(abs(a - b) for a, b in zip(new, weights[k])))
            weights[k] = new
        if moved <= 0.001:
            return {k: weights[k] for k in texts.keys() - answers.keys()}


def test_spread_answers(spark):
    """Two topics with words of their own; each run sees other answers."""
    pick = random.Random(9)
    topics = ["sun beach warm sand".split(), "snow ice cold storm".split()]
    texts = {f"t{i}": sorted({pick.choice(topics[i % 2] + ["the", "day"]) for _ in range(5)}) for i in range(40)} | {"empty": []}
    answers = {run: {f"t{i}": [1.0 - i % 2, float(i % 2), 0.0] for i in range(run, run + 4)} for run in (0, 1)}
    answers[0]["t9"] = [0.5, 0.5, 0.0]
    given = [(run, k, w) for run, named in answers.items() for k, w in named.items()]
    found = spread_answers(
        spark.createDataFrame(list(texts.items()), "key string, words array<string>"),
        spark.createDataFrame(given, "run int, key string, weights array<double>"),
        3,
        runs=(0, 1),
    )
    got = {(r.run, r.key): r.weights for r in found.collect()}
    want = {(run, k): w for run in answers for k, w in spread(texts, answers[run], 3).items()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_rounds_leave_no_weights_behind(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("emocascade.operators.answers.cut_lineage", lambda df: stored.append(df.columns) or df.checkpoint())
    texts = spark.createDataFrame([("a", ["sun"]), ("b", ["sun", "sea"]), ("c", ["sea", "ice"]), ("d", ["ice"])], "key string, words array<string>")
    answers = spark.createDataFrame([(0, "a", [1.0, 0.0])], "run int, key string, weights array<double>")
    found = spread_answers(texts, answers, 2)
    assert {r.key for r in found.collect()} == {"b", "c", "d"}
    assert len(stored) == 2
    folders = {file.rsplit("/", 2)[0] for file in found.inputFiles()}
    assert len(folders) == 1


def test_versions_are_kept_and_not_counted_twice(spark, work_dir):
    january, february, march = (datetime.date(2020, m, 1) for m in (1, 2, 3))
    rows = [(january, 1, "old words"), (january, 2, None), (february, 3, "new words"), (march, 4, "old")]
    docs = spark.createDataFrame(rows, "period date, doc_id long, text string")
    add_periods(docs, work_dir)
    before = sorted(map(tuple, version_changes(spark, work_dir).collect()))
    add_periods(docs.where("doc_id = 3"), work_dir)
    assert sorted(map(tuple, version_changes(spark, work_dir).collect())) == before
    version = load_version(spark, work_dir, february)
    assert version.n_docs == 3
    assert {r.term: r.df for r in version.idf.collect()} == {"old": 1, "new": 1, "words": 2, "": 2}
    # A month whose documents have lost all their words keeps none of their terms.
    add_periods(spark.createDataFrame([(february, 3, "")], docs.schema), work_dir)
    assert {r.term: r.df for r in load_version(spark, work_dir, march).idf.collect()} == {"old": 2, "words": 1, "": 1}
