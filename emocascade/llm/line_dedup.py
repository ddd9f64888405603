"""Removes lines that many documents share, by probing a minimal perfect hash of repeated lines.

1. Each task hashes the lines of its documents and counts documents per hash; Spark
   adds these counts up.
2. Lines of several documents are dealt to shards. A minimal perfect hash numbers
   a shard's lines without gaps, so that two plain arrays hold all there is to
   know: a fingerprint and the number of documents of each line.
3. Documents don't join their lines. Each sends one packed list of hashes to each
   shard that it needs, where a task holds the arrays of one shard at a time and
   streams the lists past them.

A shard has at most about ``SHARD_LINES`` lines, and is copied for as many tasks as its
lists need; a line in a third of all documents therefore spreads its readers over
many tasks. Nothing goes through the driver but the number of repeated lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emocascade.llm.repeats import TEXT_KEY, with_text_key
from emocascade.llm.storage import stored
from emocascade.llm.text_arrays import FOLDED_VALUES, SPACED_WORD, RollingHash, TextSlice, mix, signed, text_slices
from emocascade.sources.tables import read_table

MIN_DOCS = 10
MIN_CHARS = 1
SHARD_LINES = 1 << 16
LISTS_PER_TASK = 1 << 16
#: Places for each line in the tables of the perfect hash: more take memory, fewer take steps.
SPARE = 1.5


class Lines(NamedTuple):
    """The keys of a slice's lines: hashes, which of them count, and the lines' bounds by row."""

    hashes: np.ndarray
    counted: np.ndarray
    bounds: np.ndarray


def line_keys(part: TextSlice, min_chars: int = MIN_CHARS) -> Lines:
    """Hashes of all lines, without outer white space and with A-Z in lower case."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.sort(np.concatenate((part.offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((part.offsets[1:], breaks)))
    bounds = np.searchsorted(breaks, part.offsets) + np.arange(len(part.offsets))
    solid = np.concatenate((np.flatnonzero(SPACED_WORD[part.data]), [len(part.data)]))
    first, after = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = first < after
    starts = np.where(filled, solid[first], starts)
    ends = np.where(filled, solid[after - 1] + 1, starts)
    chars = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    hashes = RollingHash(FOLDED_VALUES[part.data]).ranges(starts, ends)
    return Lines(hashes, chars[ends] - chars[starts] >= min_chars, bounds)


def _distinct(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each row's distinct keys, ordered by hash."""
    rows = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.bounds))[lines.counted]
    hashes = lines.hashes[lines.counted]
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], hashes[new]


class PerfectHash:
    """Numbers ``n`` distinct 64-bit keys from 0 to ``n - 1``; other keys get any number or -1.

    Each table marks the places that exactly one of the remaining keys falls on; the
    others go on to the next, smaller table. A key's number is its mark's rank.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self._ranks = [np.cumsum(table) - 1 for table in tables]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def fit(cls, keys: np.ndarray) -> PerfectHash:
        tables = []
        while len(keys):
            size = 8 * (1 + int(SPARE * len(keys)) // 8)
            places = cls._places(keys, len(tables), size)
            tables.append(np.bincount(places, minlength=size) == 1)
            keys = keys[~tables[-1][places]]
        return cls(tables)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left, passed = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, (table, ranks) in enumerate(zip(self.tables, self._ranks)):
            places = self._places(keys[left], level, len(table))
            marked = table[places]
            found[left[marked]] = passed + ranks[places[marked]]
            left, passed = left[~marked], passed + int(ranks[-1]) + 1
        return found


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each hash that don't depend on its place in the tables."""
    return (mix(hashes ^ np.uint64(0x5BD1E995)) >> np.uint64(32)).astype(np.uint32)


INDEX = "shard int, copies int, tables array<binary>, fingerprints binary, n_docs binary"


def _build(lines: pa.Table) -> pa.Table:
    """One shard of the index, from its ``line, n_docs, shard, copies`` rows."""
    hashes = lines.column("line").to_numpy().view(np.uint64)
    order = PerfectHash.fit(hashes)
    numbers = order.numbers(hashes)
    marks, counts = np.zeros(len(hashes), np.uint32), np.zeros(len(hashes), np.int64)
    marks[numbers], counts[numbers] = fingerprints(hashes), lines.column("n_docs").to_numpy()
    arrays = [[np.packbits(t).tobytes() for t in order.tables]], [marks.tobytes()], [counts.tobytes()]
    return pa.table(
        [
            lines.column("shard")[:1],
            lines.column("copies")[:1],
            pa.array(arrays[0], pa.list_(pa.binary())),
            *(pa.array(x, pa.binary()) for x in arrays[1:]),
        ],
        names=["shard", "copies", "tables", "fingerprints", "n_docs"],
    )


class LineIndex:
    """One shard's arrays, ready to be probed."""

    def __init__(self, tables: list[bytes], marks: bytes, counts: bytes):
        self._order = PerfectHash([np.unpackbits(np.frombuffer(t, np.uint8)).astype(bool) for t in tables])
        self._marks, self._counts = np.frombuffer(marks, np.uint32), np.frombuffer(counts, np.int64)

    def n_docs(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each line occurs; 0 for lines that the index doesn't hold."""
        numbers = self._order.numbers(hashes)
        return np.where((numbers >= 0) & (self._marks[numbers] == fingerprints(hashes)), self._counts[numbers], 0)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards)).astype(np.int32)


def count_lines(texts: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(line, n_docs)``: hashes of all distinct lines, and how many rows hold them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                _, hashes = _distinct(line_keys(part, min_chars))
                lines, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(lines), pa.array(counts)], names=["line", "n_docs"])

    return texts.select("text").mapInArrow(scan, "line long, n_docs long").groupBy("line").agg(F.sum("n_docs").alias("n_docs"))


def index_lines(counts: DataFrame, shards: int) -> DataFrame:
    """The sharded index of all lines of two or more documents.

    ``copies`` says for how many tasks a shard is needed: documents send it at most one
    list for each line they hold.
    """
    # The remainder of the unsigned hash, as the documents compute it.
    unsigned = F.conv(F.hex("line"), 16, 10).cast("decimal(20,0)")
    counts = counts.withColumn("shard", (unsigned % shards).cast("int"))
    loads = counts.groupBy("shard").agg((1 + F.sum("n_docs") / LISTS_PER_TASK).cast("int").alias("copies"))
    repeated = counts.where("n_docs > 1").join(loads, "shard")
    return repeated.groupBy("shard").applyInArrow(_build, INDEX)


def _lists(texts: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """Each text's distinct lines: one packed list for each shard."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(TEXT_KEY).to_numpy()
            for part in text_slices(batch.column("text")):
                rows, hashes = _distinct(line_keys(part, min_chars))
                shard = _shard(hashes, shards)
                order = np.lexsort((shard, rows))
                rows, shard, data = rows[order], shard[order], hashes[order].tobytes()
                new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(shard, prepend=-1) != 0))
                ends = np.append(new[1:], len(rows))
                lists = [data[8 * a : 8 * b] for a, b in zip(new, ends)]
                columns = [pa.array(keys[part.lo : part.hi][rows[new]]), pa.array(shard[new]), pa.array(lists, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[TEXT_KEY, "shard", "lines"])

    return texts.mapInArrow(scan, f"{TEXT_KEY} long, shard int, lines binary")


def _probe(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Reads a shard's arrays, then answers the lists that follow them."""
    index = None
    for batch in batches:
        keys, found = [], []
        shards = [i for i, x in enumerate(batch.column("tables")) if x.is_valid]
        for at, to in zip([0, *shards], [*shards, len(batch)]):
            if at in shards:
                index = LineIndex(*(batch.column(name)[at].as_py() for name in ("tables", "fingerprints", "n_docs")))
                at += 1
            lists = batch.column("lines")[at:to]
            sizes = [len(x.as_buffer()) // 8 for x in lists]
            hashes = np.frombuffer(b"".join(x.as_buffer() for x in lists), np.uint64)
            common = index.n_docs(hashes) >= min_docs if len(hashes) else np.zeros(0, bool)
            keys.append(np.repeat(batch.column(TEXT_KEY)[at:to].to_numpy(), sizes)[common])
            found.append(hashes[common])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys), pa.int64()), signed(np.concatenate(found))], names=[TEXT_KEY, "line"]
        )


def probe_lines(lists: DataFrame, index: DataFrame, min_docs: int) -> DataFrame:
    """``(_text_key, line)``: the lines of each text that at least ``min_docs`` documents hold."""
    copies = index.withColumn("copy", F.explode(F.expr("sequence(0, copies - 1)"))).drop("copies")
    lists = lists.join(index.select("shard", "copies"), "shard").withColumn("copy", F.expr(f"int(pmod({TEXT_KEY}, copies))"))
    dealt = copies.unionByName(lists.drop("copies"), allowMissingColumns=True).repartition("shard", "copy")
    # Within a shard's copy, the arrays come before the lists.
    ordered = dealt.sortWithinPartitions("shard", "copy", F.col("tables").isNull())
    return ordered.mapInArrow(lambda batches: _probe(batches, min_docs), f"{TEXT_KEY} long, line long")


def _remove(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = batch.column("common")
        for part in text_slices(batch.column("text")):
            hashes, _, bounds = line_keys(part)
            data, kept, n_lines = part.data.tobytes(), [], np.diff(bounds)
            n_dropped = np.zeros(len(n_lines), np.int64)
            for i in range(part.hi - part.lo):
                text, gone = data[part.offsets[i] : part.offsets[i + 1]], common[part.lo + i]
                if gone.is_valid:
                    stays = ~np.isin(hashes[bounds[i] : bounds[i + 1]], gone.values.to_numpy().view(np.uint64))
                    n_dropped[i] = len(stays) - np.count_nonzero(stays)
                    text = b"\n".join(line for line, s in zip(text.split(b"\n"), stays) if s)
                kept.append(text)
            columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines), pa.array(n_dropped)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part.lo : part.hi], *columns], names=names)


def remove_common_lines(
    docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """``(doc_id, kept_text, n_lines, n_dropped)`` for every row of ``docs``.

    Lines end at ``\\n``; NULL and empty texts have one empty line. Lines are equal if they
    agree without outer ASCII white space and in ASCII lower case. A line goes if at
    least ``min_docs`` documents hold it and it has ``min_chars`` characters or more; the
    others stay as they are, joined by ``\\n``. Each row counts as a document, so
    repeated rows are shared lines. A line that is in no other document is taken for a
    common one with a chance of less than 1 in 2**32. Other columns of ``docs`` are not used.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be 2 or more: lines of single documents are not indexed")
    docs = with_text_key(docs.select("doc_id", "text"))
    texts = docs.select(TEXT_KEY, "text")
    counts = stored(count_lines(texts, min_chars))
    shards = 1 + counts.where("n_docs > 1").count() // shard_lines
    found = probe_lines(_lists(texts, shards, min_chars), stored(index_lines(counts, shards)), min_docs)
    common = found.groupBy(TEXT_KEY).agg(F.collect_set("line").alias("common"))
    joined = docs.join(common, TEXT_KEY, "left").drop(TEXT_KEY)
    numbers = [StructField(name, LongType()) for name in ("n_lines", "n_dropped")]
    out = StructType([docs.schema["doc_id"], StructField("kept_text", StringType()), *numbers])
    return joined.mapInArrow(lambda batches: _remove(batches, out.names), out)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its lines many documents share, and a digest of the others."""
    cleaned = remove_common_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
