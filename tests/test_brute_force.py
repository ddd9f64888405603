"""Jobs without reference SQL, checked against plain-Python re-computations.

The inputs are the smallest tables; the Python versions loop over collected
rows, which is only possible because those tables are small.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from emocascade.functions.labels import EMOJI, SCORED_EMOTIONS, TRAINED_LABELS
from emocascade.operators import features as fe
from emocascade.plans import evaluation, labels
from emocascade.plans.featurize import tfidf_corpus
from tests.compare import close

WORD = regex.compile(r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?")


def py_terms(text):
    words = WORD.findall((text or "").lower())
    if len(words) < 2:
        return words
    return words + [""] + [f"{a} {b}" for a, b in zip(words[:-2], words[1:-1])]


# Made-up text for the test: letters from several scripts, digits, apostrophes, marks and spaces.
ALPHABET = st.sampled_from(list("abcXYZ ' ’_-.!0123²éÉßİΣσç 北京\t\n😄"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=8))
def test_terms_match_a_python_tokenizer(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["terms"] for r in fe.term_lists(df).collect()}
    for i, t in enumerate(texts):
        if any(c in t for c in "İΣσ"):
            continue  # case folding of these letters differs between Java and Python
        assert got[i] == py_terms(t), t


def short_run(spark, tables_dir) -> tuple[dict, dict]:
    """Weights after three epochs, and ``(train, validation)`` losses at each of them."""
    x = defaultdict(dict)
    for r in tfidf_corpus(spark, tables_dir).collect():
        x[r["doc_id"]][r["term"]] = r["x"]
    n = spark.read.parquet(f"{tables_dir}/annotations.parquet").count()
    rows = defaultdict(list)
    for r in labels.split_rows(spark, tables_dir).collect():
        rows[r["label"], r["split"]].append((r["doc_id"], r["y"]))

    def probability(w, doc):
        return 1 / (1 + math.exp(-max(min(sum(v * w.get(t, 0.0) for t, v in x[doc].items()), 709), -709)))

    def loss(w, part):
        clipped = [(min(max(probability(w, doc), 1e-7), 1 - 1e-7), y) for doc, y in part]
        return -sum(math.log(p if y else 1 - p) for p, y in clipped) / len(part) if part else None

    weights, losses = {}, {}
    for label in TRAINED_LABELS:
        w, train = defaultdict(float), rows[label, "train"]
        for epoch in range(3):
            before = loss(w, train)
            grad = defaultdict(float)
            for doc, y in train:
                p = probability(w, doc)
                for t, v in x[doc].items():
                    grad[t] += v * (p - y) / (p * (1 - p) + 1e-7)
            for t, g in grad.items():
                w[t] -= 0.01 * g / n
            losses[label, epoch] = before, loss(w, rows[label, "validation"])
        weights |= {(label, t): v for t, v in w.items()}
    return weights, losses


def stage2_arrays(rows):
    """``(ids, X, Y, train)`` of stage-2 rows; ``train`` marks each emoji's training rows."""
    splits = {(r["emoji"], r["doc_id"]): r["split"] for r in labels.stage_splits(rows).collect()}
    ids, xs, ys = zip(*sorted((r["doc_id"], r["x"], r["y"]) for r in rows.collect()))
    train = {e: np.array([splits[e, d] == "train" for d in ids]) for e in EMOJI}
    return ids, np.array(xs), np.array(ys, dtype=float), train


def short_head(rows) -> dict:
    _, X, Y, train = stage2_arrays(rows)
    expected = {}
    for j, emoji in enumerate(EMOJI):
        xt, yt = X[train[emoji]], Y[train[emoji], j]
        w, b = np.zeros(len(SCORED_EMOTIONS)), 0.0
        for _ in range(3):
            p = 1 / (1 + np.exp(-(xt @ w + b)))
            e = (p - yt) / (p * (1 - p))
            w = w - 1e-5 * (xt.T @ e) / len(yt)
            b = b - 1e-6 * e.mean()
        expected |= {(emoji, name): w[i] for i, name in enumerate(SCORED_EMOTIONS)} | {(emoji, "bias"): b}
    return expected


def test_mean_bce_matches_numpy(spark, small_dir):
    _, X, Y, train = stage2_arrays(labels.gold_stage_rows(spark, small_dir))
    sheet = {r["emotion"]: r for r in spark.read.parquet(f"{small_dir}/head_weights.parquet").collect()}
    got = {(r["emoji"], r["split"]): (r["n"], r["bce"]) for r in evaluation.mean_bce(spark, small_dir).collect()}
    assert len(got) == 2 * len(EMOJI)
    for j, emoji in enumerate(EMOJI):
        p = 1 / (1 + np.exp(-(X @ np.array([sheet[e][emoji] for e in SCORED_EMOTIONS]) + sheet["bias"][emoji])))
        loss = -(Y[:, j] * np.log(p) + (1 - Y[:, j]) * np.log(1 - p))
        for split, rows in (("train", train[emoji]), ("validation", ~train[emoji])):
            n, bce = got[emoji, split]
            assert n == rows.sum() and (close(bce, loss[rows].mean()) if n else bce is None)
