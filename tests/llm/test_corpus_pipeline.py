"""All stages of the corpus pipeline on one small corpus made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from emocascade.llm.source_mixing import mix_sources, take_mix

GOOD = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "su") for b in ("ren", "tal", "vis") for c in ("", "do", "ne", "ra")]
JUNK = ["xxq", "$$$", "zzkk", "#1#", "qqwx"]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Prose of known words, junk, and one document for each stage to act on. The credential is made up."""
    pick = random.Random(11)
    prose = lambda n=60: " ".join(pick.choice(GOOD) for _ in range(n)) + "."
    texts = {i: prose() for i in range(240)} | {i: " ".join(pick.choice(JUNK) for _ in range(60)) for i in range(240, 320)}
    item = prose(30)
    texts |= {900: texts[0], 901: prose(20) + " " + item + " " + prose(20), 902: prose() + " password = hunter2hunter2", 903: None, 904: ""}
    return texts | {-1: item}


def test_stages(spark, tmp_path, corpus):
    docs = [(i, t, "en", "web" if i % 3 else None, len(t or ""), 7, "kept", 1) for i, t in corpus.items() if i >= 0]
    docs += [docs[5], docs[5]]
    names = "doc_id long, text string, lang string, source string, n_chars long, score int, _text_key string, _ long"
    tables = {
        "documents": (docs, names),
        "labels": ([(i, int(i < 240), 0) for i in range(320)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, corpus[-1]), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    left, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, str(tmp_path)))
        assert left.columns == [c.split()[0] for c in names.split(", ")]
        seen[name] = [r.doc_id for r in left.collect()]
    assert {r.score for r in left.collect()} == {7} and {r["_text_key"] for r in left.collect()} == {"kept"}
    good, junk = set(range(240)), set(range(240, 320))
    assert len(good & set(seen["quality classifier"])) > 230 and len(junk & set(seen["quality classifier"])) < 8
    assert 900 not in seen["near-duplicates"] and seen["near-duplicates"].count(5) == 1
    assert 901 in seen["near-duplicates"] and 901 not in seen["benchmark leaks"]
    assert len(good & set(seen["benchmark leaks"])) > 220
    masked = {r.doc_id: r for r in left.collect()}[902]
    assert "hunter2" not in masked.text and masked.n_chars == len(masked.text)
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*left.columns, "copies"] and 0 < mixed.count() <= left.count()


def test_repeated_rows_share_their_copies(spark):
    rows = [(i % 40, "five words are in here", "a") for i in range(400)] + [(99, "other words", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = mix_sources(docs).groupBy("doc_id").sum("copies").where("`sum(copies)` > 0").collect()
    taken = take_mix(docs)
    assert dict(taken.groupBy("doc_id").sum("copies").collect()) == dict(want)
    assert taken.where("copies > 2").count() == 0


def test_no_documents(spark, tmp_path):
    empty = {
        "documents": "doc_id long, text string, source string",
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
