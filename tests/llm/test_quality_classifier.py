"""The quality classifier on texts and labels made for the tests."""

from __future__ import annotations

import random

import numpy as np

from emocascade.llm.quality_classifier import fit_network, fit_quality, is_held_out


def test_separates_held_out_rows(spark):
    pick = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "ig", "or")]
    rows = []
    for i in range(600):
        text = [pick.choice(words) for _ in range(pick.randint(5, 60))]
        rows.append((i, " ".join(text) if i % 3 else "## ".join(text), int(i % 3 > 0)))
    rows += [(600, None, None), (601, "", None), (None, "a text without an id", 1), rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").selectExpr("*", "'x' AS score")
    got = fit_quality(table, table).score(table).withColumn("held_out", is_held_out()).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    judged = got[got.held_out & got.quality.notna() & got.doc_id.notna()]
    assert ((judged.score >= 0.5) == (judged.quality == 1)).mean() > 0.95
    assert got[got.doc_id == 5].score.nunique() == 1


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in fit_quality(docs, labels).score(docs).collect()} == {0.5}
    assert fit_quality(docs.where("false"), labels).score(docs.where("false")).count() == 0


def test_temperature_softens_noisy_labels():
    random = np.random.default_rng(1)
    x = random.normal(size=(600, 4))
    y = (x[:, 0] + 2 * random.normal(size=600) > 0).astype(float)
    assert fit_network(x, y).temperature > 1
