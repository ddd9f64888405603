"""Operators on small hand-built rows, with the expected values worked by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from emocascade.functions.math import rescale, rounded_rescale
from emocascade.operators import features as fe
from emocascade.operators import sampling
from emocascade.operators.head import weight_sheet_parameters
from emocascade.operators.ordered import keys_at


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


TOKEN_CASES = [
    ("I love you", ["i", "love", "you"], ["i", "love", "you", "", "i love"], ["i", "love", "you", "i love", "love you"]),
    ("Don't stop", ["don't", "stop"], ["don't", "stop", ""], ["don't", "stop", "don't stop"]),
    ("rock'n'roll", ["rock'n", "roll"], ["rock'n", "roll", ""], ["rock'n", "roll", "rock'n roll"]),
    ("don’t", ["don", "t"], ["don", "t", ""], ["don", "t", "don t"]),
    ("Café Straße", ["café", "straße"], ["café", "straße", ""], ["café", "straße", "café straße"]),
    ("x² a_b 3.14", ["x²", "a_b", "3", "14"], ["x²", "a_b", "3", "14", "", "x² a_b", "a_b 3"],
     ["x²", "a_b", "3", "14", "x² a_b", "a_b 3", "3 14"]),
    ("I", ["i"], ["i"], ["i"]),
    ("!!! \U0001F604", [], [], []),
    ("", [], [], []),
    ("\t  padded\n\nLINES  ", ["padded", "lines"], ["padded", "lines", ""], ["padded", "lines", "padded lines"]),
]


def test_tokens_and_ngrams(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(TOKEN_CASES)] + [(len(TOKEN_CASES), None)]
    d = docs(spark, rows)
    words = dict(fe.tokenized(d).collect())
    shifted = {r["doc_id"]: r["terms"] for r in fe.term_lists(d).collect()}
    complete = {r["doc_id"]: r["terms"] for r in fe.term_lists(d, ngram_mode="complete").collect()}
    for i, (_, w, s, c) in enumerate(TOKEN_CASES):
        assert words[i] == w
        assert shifted[i] == s
        assert complete[i] == c
        assert len(s) == (2 * len(w) - 1 if w else 0)
    assert words[len(TOKEN_CASES)] == [] and shifted[len(TOKEN_CASES)] == []


F2_ROWS = [(0, "I love you"), (1, "I love cats, I love dogs"), (2, "I don't"), (3, "I")]


def f3_targets(spark):
    pos = {1, 5, 9, 11}
    return spark.createDataFrame([("l", i, int(i in pos)) for i in range(12)], "label string, doc_id bigint, y int")


def test_sampling_fixture(spark):
    t = f3_targets(spark)
    assert sampling.label_counts(t, ["l", "none"]).orderBy("label").collect() == [
        ("l", 4, 12), ("none", 0, 0)]
    prefix = sampling.prefix_sample(t)
    assert sorted(r["doc_id"] for r in prefix.collect()) == list(range(7))
    assert sorted(r["doc_id"] for r in sampling.balanced_sample(t).collect()) == [0, 1, 2, 3, 4, 5, 9, 11]
    split = {r["doc_id"]: r["split"] for r in sampling.validation_split(prefix).collect()}
    assert split == {0: "validation", **{i: "train" for i in range(1, 7)}}
    held = {r["doc_id"]: r["split"] for r in sampling.last_positives_holdout(t, 3, label_col="label").collect()}
    assert sorted(k for k, v in held.items() if v == "validation") == [5, 9, 11]
    assert len(held) == 12


def test_prefix_sample_keeps_everything_when_negatives_run_out(spark):
    t = spark.createDataFrame([("l", i, int(i % 3 != 0)) for i in range(9)], "label string, doc_id bigint, y int")
    assert prefix_ids(t) == list(range(9))


def prefix_ids(t):
    return sorted(r["doc_id"] for r in sampling.prefix_sample(t).collect())


@pytest.mark.parametrize("spread", [1, 10**12])
def test_keys_are_found_by_position(spark, spread):
    rows = [("a" if i % 3 else "b", (i * i % 97 - 40) * spread) for i in range(200)]
    # One key lies far off all others.
    rows.append(("a", 10**17))
    groups = {g: sorted(k for h, k in rows if h == g) for g in "ab"}
    places = [("a", 1), ("a", 60), ("a", len(groups["a"])), ("b", 7), ("b", len(groups["b"]) + 1), ("none", 1)]
    t, at = spark.createDataFrame(rows, "g string, k bigint"), spark.createDataFrame(places, "g string, at bigint")
    expected = {(g, n): groups[g][n - 1] for g, n in places if g in groups and n <= len(groups[g])}
    for few in (True, False):
        assert {(r["g"], r["at"]): r["k"] for r in keys_at(t, ["g"], "k", at, few_groups=few).collect()} == expected


@pytest.mark.parametrize("p,score,binary,old_binary", [
    (0.25, 0.0, 0.0, 0), (0.5, 0.0, 0.0, 0), (0.6, 0.4, 0.0, 1), (0.625, 0.5, 0.0, 1),
    (0.7, 0.8, 1.0, 1), (0.75, 1.0, 1.0, 1), (0.9, 1.0, 1.0, 1)])
def test_rescaling_and_rounding(spark, p, score, binary, old_binary):
    r = spark.range(1).select(rescale(F.lit(p)).alias("s"), rounded_rescale(F.lit(p), 0).alias("b")).first()
    assert r["s"] == pytest.approx(score)
    assert r["b"] == binary
    assert int(p > 0.5) == old_binary


def sheet(spark, rows):
    cols = ", ".join(f"{e} double" for e in ["smile", "cry", "angry", "scared", "surprised", "sick", "heart",
                                             "starstruck", "thinking", "neutral_face"])
    return spark.createDataFrame(rows, f"emotion string, {cols}")


def test_weight_sheet_validation(spark):
    from emocascade.functions.labels import SCORED_EMOTIONS

    good = [(e, *[0.5] * 10) for e in SCORED_EMOTIONS] + [("bias", *[-0.25] * 10)]
    assert weight_sheet_parameters(sheet(spark, good)).count() == 290
    with pytest.raises(ValueError, match="exactly once"):
        weight_sheet_parameters(sheet(spark, good[1:])).count()
    with pytest.raises(ValueError, match="bias"):
        weight_sheet_parameters(sheet(spark, good + [("extra", *[0.0] * 10)])).count()
    holed = [good[0][:3] + (None,) + good[0][4:]] + good[1:]
    with pytest.raises(ValueError, match="NULL"):
        weight_sheet_parameters(sheet(spark, holed)).count()
    lenient = weight_sheet_parameters(sheet(spark, holed), null_as_zero=True)
    assert lenient.where(F.col("value").isNull()).count() == 0
