"""Removes byte strings that occur more than once in a corpus, by prefix-free parsing.

A rolling hash over the bytes cuts every text into phrases. A new phrase starts
where the trigger, the smallest hash within the next ``length`` bytes, changes,
and neighbouring phrases overlap by ``length - 1`` bytes; so each string of
``length`` bytes lies in exactly one phrase, and equal strings lie in phrases
with equal triggers. In repetitive text the dictionary of distinct phrases is
small. A phrase that the parse uses twice is repeated as a whole. Only within
the dictionary, among distinct phrases with the same trigger, are suffixes
compared.

Suffixes need no full order: all that matters is which of them agree on their first
``length`` bytes. Suffixes are therefore brought together by that prefix, first
in blocks of ``BLOCK`` neighbours that share a core, then singly where the bytes
around equal cores differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from emocascade.llm.repeats import (
    TEXT_KEY,
    by_text,
    counted_up,
    covered_units,
    repeated_runs,
    runs_of_slice,
    settle,
    with_text_key,
)
from emocascade.llm.text_arrays import BYTE_VALUES, RollingHash, TextSlice, signed, text_slices
from emocascade.llm.storage import stored
from emocascade.sources.storage import release_shuffles
from emocascade.sources.tables import read_table

LENGTH_BYTES = 400
TRIGGER_BYTES = 24
BLOCK = 32
#: Every byte is a unit with several 64-bit values, so texts are taken in smaller slices than for words.
SLICE_BYTES = 1 << 18


def _bytes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[part.data], part.offsets


def _suffix_blocks(texts: DataFrame, phrases: DataFrame, length: int, trigger: int) -> DataFrame:
    """The suffixes of dictionary phrases, in blocks of ``BLOCK`` neighbouring starts.

    Blocks are laid out from the trigger's place, so copies are cut alike. ``core``
    is the hash of the bytes that all suffixes of a block share; ``before`` and
    ``after`` are the bytes around it, fewer at the ends of a phrase.
    """
    edge = BLOCK - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(TEXT_KEY).to_numpy()
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                row, run = runs_of_slice(batch.column("runs"), part)
                values, bounds = _bytes(part)
                rolling = RollingHash(values)
                triggers = rolling.windows(trigger)
                lo = bounds[row]
                first = lo + run["first"]
                place = np.array(
                    [a + int(np.argmax(triggers[a : a + length].view(np.int64) == s)) for a, s in zip(first, run["seed"])],
                    np.int64,
                )
                start = first - (first - place) % BLOCK
                which, block = counted_up(np.zeros(len(start), np.int64), (lo + run["last"] - start) // BLOCK + 1)
                start = start[which] + block * BLOCK
                first = np.maximum(first[which], start)
                last = np.minimum((lo + run["last"])[which], start + edge)
                data = part.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[part.lo : part.hi][row[which]]),
                        signed(rolling.ranges(start + edge, start + length)),
                        pa.array([data[a:b] for a, b in zip(first, start + edge)], pa.binary()),
                        pa.array([data[a:b] for a, b in zip(start + length, last + length)], pa.binary()),
                        pa.array((first - lo[which]).astype(np.int32)),
                        pa.array((last - lo[which]).astype(np.int32)),
                        pa.array(run["n"][which]),
                    ],
                    names=[TEXT_KEY, "core", "before", "after", "first", "last", "n"],
                )

    runs = phrases.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("seed", "first", "last", "n")).alias("runs"))
    return texts.join(runs, TEXT_KEY).mapInArrow(
        cut, f"{TEXT_KEY} long, core long, before binary, after binary, first int, last int, n long"
    )


def _suffixes(blocks: DataFrame) -> DataFrame:
    """Each suffix of the blocks, with a hash of its bytes outside the block's core."""
    first = F.col("first") + F.col("i")
    n_after = F.lit(BLOCK - 1) - F.octet_length("before") + F.col("i")
    rest = F.xxhash64(F.expr("substring(before, i + 1)"), F.substring("after", F.lit(1), n_after))
    return blocks.select("*", F.explode(F.expr("sequence(0, last - first)")).alias("i")).select(
        TEXT_KEY, "core", rest.alias("rest"), first.alias("first"), first.alias("last"), "n"
    )


def _remove(batches: Iterator[pa.RecordBatch], length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept, n_bytes, n_removed, n_spans = batch.column("spans"), [], [], [], []
        for i, text in enumerate(batch.column("text")):
            data = (text.as_py() or "").encode()
            n_bytes.append(len(data))
            covered = covered_units(spans[i], len(data), length)
            runs = 0
            if covered is not None:
                data = np.frombuffer(data, np.uint8)[~covered].tobytes()
                runs = int(covered[0]) + int(np.count_nonzero(covered[1:] & ~covered[:-1]))
            kept.append(data)
            n_removed.append(n_bytes[-1] - len(data))
            n_spans.append(runs)
        columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), *map(pa.array, (n_bytes, n_removed, n_spans))]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH_BYTES, trigger: int = TRIGGER_BYTES) -> DataFrame:
    """``(doc_id, kept_bytes, n_bytes, n_removed, n_spans)`` for every row of ``docs``.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts at
    any other place, in the same text or another; strings never cross texts and are
    judged on the input. ``n_spans`` counts the maximal removed runs. The kept bytes
    can split a character, so they are binary. NULL and empty texts have no bytes.
    Repeated rows are repeated text. Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    docs = with_text_key(docs.select("doc_id", "text"))
    texts = docs.select(TEXT_KEY, "text")
    release_shuffles(spark)
    phrases = repeated_runs(texts, _bytes, length, trigger, SLICE_BYTES)
    release_shuffles(spark)
    blocks = settle(stored(_suffix_blocks(texts, phrases.mixed, length, trigger)), "core", ["before", "after"])
    release_shuffles(spark)
    suffixes = settle(stored(_suffixes(blocks.mixed)), "core", ["rest"])
    release_shuffles(spark)
    spans = phrases.whole.union(blocks.whole).union(suffixes.whole)
    joined = docs.join(by_text(spans), TEXT_KEY, "left").drop(TEXT_KEY)
    numbers = [StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    out = StructType([docs.schema["doc_id"], StructField("kept_bytes", BinaryType()), *numbers])
    return joined.mapInArrow(lambda batches: _remove(batches, length, out.names), out)


def deduplicated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings take, and a digest of the rest."""
    cleaned = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
