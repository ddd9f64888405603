"""Groups near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint takes each bit by majority over the hashes of all word shingles. Two
fingerprints that differ in at most ``max_bits`` bits are linked, and documents
are grouped by chains of links.

Random fingerprints all lie about 32 bits apart, so a single vantage-point tree
over the corpus could prune little and its cost would grow with the square of the
corpus. The corpus is therefore first partitioned by distance zero on parts of the
fingerprint: of ``max_bits + 2`` blocks, two close fingerprints agree on at least
two, so each pair of blocks spreads the fingerprints over shards that hold every
close pair. Within a shard, a vantage-point tree finds the exact neighbours:
triangle bounds rule out branches, and queries near a boundary visit both sides.
Only distinct fingerprints are compared, and each shard yields a spanning forest,
not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from emocascade.llm.components import connected_components
from emocascade.llm.storage import free_name, stored
from emocascade.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LEAF = 256


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z count as a-z, words are parted by ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    spans = zip(starts, ends[shingle - 1 :]) if len(starts) >= shingle else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def _fingerprint(text: pa.Array, shingle: pa.Array) -> pa.Array:
    found = [text_fingerprint(t.as_py(), n.as_py()) for t, n in zip(text, shingle)]
    return pa.array(np.array(found, np.uint64).view(np.int64))


class VantageTree:
    """Exact search for the fingerprints of an array within a Hamming distance."""

    def __init__(self, points: np.ndarray, index: np.ndarray | None = None):
        self.index = np.arange(len(points)) if index is None else index
        self.points, self.near, self.far = points, None, None
        if len(points) > LEAF:
            distance = np.bitwise_count(points ^ points[0])
            self.border = int(np.median(distance))
            inner = distance <= self.border
            if not inner.all():
                self.near = VantageTree(points[inner], self.index[inner])
                self.far = VantageTree(points[~inner], self.index[~inner])

    def within(self, point: np.uint64, radius: int) -> np.ndarray:
        if self.near is None:
            return self.index[np.bitwise_count(self.points ^ point) <= radius]
        away = int(np.bitwise_count(self.points[0] ^ point))
        found = []
        if away - radius <= self.border:
            found.append(self.near.within(point, radius))
        if away + radius > self.border:
            found.append(self.far.within(point, radius))
        return np.concatenate(found)


def linked_groups(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point, the place of the first point that a chain of links leads to."""
    tree, group = VantageTree(points), np.full(len(points), -1)
    for first in range(len(points)):
        if group[first] >= 0:
            continue
        group[first] = first
        open_points = [first]
        while open_points:
            found = tree.within(points[open_points.pop()], radius)
            found = found[group[found] < 0]
            group[found] = first
            open_points.extend(found.tolist())
    return group


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of each shard; its rows follow one another, maybe over several batches."""

    def links(keys: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        bounds = np.concatenate(([0], cuts, [len(points)]))
        a, b = [], []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            own = points[bounds[i] : bounds[i + 1]]
            group = linked_groups(own, radius)
            linked = np.flatnonzero(group != np.arange(len(own)))
            a.append(own[linked])
            b.append(own[group[linked]])
        pair = [pa.array(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64)) for x in (a, b)]
        return pa.RecordBatch.from_arrays(pair, names=["a", "b"])

    keys, points = np.zeros((0, 2), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        new = np.stack([batch.column(n).to_numpy().astype(np.int64) for n in ("blocks", "bits")], axis=1)
        keys = np.concatenate((keys, new))
        points = np.concatenate((points, batch.column("fingerprint").to_numpy().view(np.uint64)))
        if len(points):
            done = int(np.argmax(np.all(keys == keys[-1], axis=1)))
            if done:
                yield links(keys[:done], points[:done])
                keys, points = keys[done:], points[done:]
    if len(points):
        yield links(keys, points)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``max_bits`` of each other."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    return (
        distinct.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
        .select("fingerprint", "shard.*")
        .repartition("blocks", "bits")
        .sortWithinPartitions("blocks", "bits", "fingerprint")
        .mapInArrow(lambda batches: _shard_links(batches, max_bits), "a long, b long")
    )


def _with_roots(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, text_key, fingerprint, root)``; all rows of a group have the same root fingerprint."""
    prints = stored(
        docs.select("doc_id", _text_key().alias("text_key"), _fingerprint("text", F.lit(shingle)).alias("fingerprint"))
    )
    roots = connected_components(fingerprint_links(prints.select("fingerprint").distinct(), max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return rooted.withColumn("root", F.coalesce("root", "fingerprint"))


def _text_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` holds the 64 bits as a signed integer. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the row's own included; it is NULL only
    where a whole group has NULL ids. NULL and empty texts have fingerprint 0 and are
    linked like any others, as are repeated rows. Other columns are not used.
    """
    rooted = _with_roots(docs, shingle, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    NULL ids come last. Of repeated rows, one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    chosen = _with_roots(docs, shingle, max_bits).groupBy("root").agg(F.min(order).alias("one")).select("one.text_key")
    key = free_name(docs)
    kept = docs.withColumn(key, _text_key()).join(chosen.withColumnRenamed("text_key", key), key, "left_semi")
    return kept.dropDuplicates([key]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
