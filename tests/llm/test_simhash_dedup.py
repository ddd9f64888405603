"""SimHash groups against brute force, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from emocascade.llm.simhash_dedup import (
    VantageTree,
    fingerprint_links,
    group_near_duplicates,
    keep_one_per_group,
    text_fingerprint,
)


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    group = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            for j, q in enumerate(prints):
                if (p ^ q).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_match_brute_force(spark):
    pick = random.Random(2)
    base = [pick.choice("oak elm Ash fir yew Äpfel".split()) + str(pick.randint(0, 30)) for _ in range(300)]
    texts = [None, "", " \n", "one", "one two", "ONE two", "x y z"]
    for _ in range(40):
        edited = list(base)
        edited[pick.randrange(300)] = "new"
        texts.append(" ".join(edited))
    rows = [(i + 10, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[8], (None, "q r s"), (None, texts[9])], "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' AS root", "1 AS fingerprint")
    prints = [slow_fingerprint(t) for t in texts]
    assert prints == [text_fingerprint(t) for t in texts]
    groups = slow_groups(prints)
    got = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    for (i, _), p, g in zip(rows, prints, groups):
        assert (got[i].fingerprint % 2**64, got[i].component_id) == (p, g + 10)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *sorted(g + 10 for g in set(groups))]


def test_shards_miss_no_pair(spark):
    random_ = np.random.default_rng(4)
    start = random_.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in random_.choice(64, 3, replace=False)) for _ in start], np.uint64)
    points = np.concatenate((start, start ^ flips))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    links = {frozenset((r.a, r.b)) for r in fingerprint_links(table).collect()}
    assert links == {frozenset(map(int, pair)) for pair in zip(start.view(np.int64), (start ^ flips).view(np.int64))}


def test_tree_is_exact():
    random_ = np.random.default_rng(6)
    points = random_.integers(0, 1 << 14, 3000, dtype=np.uint64)
    tree = VantageTree(points)
    for p in points[:50]:
        assert sorted(tree.within(p, 3)) == np.flatnonzero(np.bitwise_count(points ^ p) <= 3).tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_duplicates(docs).count() == keep_one_per_group(docs).count() == 0
