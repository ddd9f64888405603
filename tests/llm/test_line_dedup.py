"""Removal of shared lines against plain counting, on rows made for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from emocascade.llm.line_dedup import PerfectHash, deduplicated_lines, remove_common_lines

UPPER = {i: i + 32 for i in range(65, 91)}


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate(UPPER)


def without_common_lines(texts: list, min_docs: int, min_chars: int) -> list[tuple]:
    seen = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if len(k) >= min_chars)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts invented for the test: shared and own lines with odd white space, repeated rows and empty texts."""
    pick = random.Random(2)
    shared = ["Share this page", "é", "ÉTÉ", "x", " ", "All rights reserved.", *(f"line {i}" for i in range(40))]
    texts = []
    for i in range(300):
        lines = [pick.choice(shared) if pick.random() < 0.6 else f"own {i} {j}" for j in range(pick.randint(0, 12))]
        texts.append("\n".join(pick.choice(("", " ", "\t\r")) + pick.choice((s, s.upper())) + pick.choice(("", "\r", "\v ")) for s in lines))
    texts += ["", None, "\n", " \n\t\n", "\n\nend", "Share this page\n" * 3000]
    rows = list(enumerate(texts))
    return [*rows, rows[0], rows[0], (None, texts[1]), (None, None), (3, "another text with a repeated id")]


@pytest.mark.parametrize(("min_docs", "min_chars", "shard_lines"), [(10, 1, 1 << 16), (2, 3, 7)])
def test_lines(spark, rows, min_docs, min_chars, shard_lines):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS line", "'x' AS shard")
    got = remove_common_lines(docs, min_docs, min_chars, shard_lines).collect()
    want = [(i, *cleaned) for (i, _), cleaned in zip(rows, without_common_lines([t for _, t in rows], min_docs, min_chars))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_perfect_hash_numbers_all_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64))
    assert sorted(PerfectHash.fit(keys).numbers(keys)) == list(range(len(keys)))


def test_report_and_empty_table(spark, tmp_path):
    spark.createDataFrame([(i, "Menu\nown %d" % i) for i in range(12)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    got = deduplicated_lines(spark, str(tmp_path)).selectExpr("*", "sha2(concat('own ', doc_id), 256) AS want").collect()
    assert len(got) == 12 and all(r.n_lines == 2 and r.n_dropped == 1 and r.kept_sha256 == r.want for r in got)
    assert remove_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
