"""Removes word passages that occur more than once in a corpus, by seed and extend.

The seeds are winnowed anchors: of all short word sequences inside a window of
``window`` words, the one with the smallest hash. Two equal windows have the same
anchor, so texts are joined on anchors that occur again, and matches are extended
from there to both sides, up to where the texts differ. What remains are the
maximal repeats of at least ``window`` words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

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
from emocascade.llm.storage import stored
from emocascade.llm.text_arrays import SPACED_WORD, RollingHash, TextSlice, find_words, signed, text_slices, word_hashes
from emocascade.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 6


def _words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(part, SPACED_WORD)
    return word_hashes(part, words), words.bounds


def _extended(texts: DataFrame, mixed: DataFrame, window: int) -> DataFrame:
    """The single windows of each run in ``mixed``, with their hashes."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(TEXT_KEY).to_numpy()
            for part in text_slices(batch.column("text")):
                row, run = runs_of_slice(batch.column("runs"), part)
                values, bounds = _words(part)
                which, at = counted_up(run["first"], run["last"] - run["first"] + 1)
                hashes = RollingHash(values).windows(window)[bounds[row[which]] + at]
                place = pa.array(at.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[part.lo : part.hi][row[which]]),
                        pa.array(run["seed"][which]),
                        signed(hashes),
                        place,
                        place,
                        pa.array(run["n"][which]),
                    ],
                    names=[TEXT_KEY, "seed", "content", "first", "last", "n"],
                )

    runs = mixed.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("seed", "first", "last", "n")).alias("runs"))
    return texts.join(runs, TEXT_KEY).mapInArrow(
        extend, f"{TEXT_KEY} long, seed long, content long, first int, last int, n long"
    )


def _remove(batches: Iterator[pa.RecordBatch], window: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept, n_words, n_removed = batch.column("spans"), [], [], []
        for i, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            covered = covered_units(spans[i], len(words), window)
            if covered is not None:
                words = [words[k] for k in np.flatnonzero(~covered)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_words), pa.array(n_removed)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, kept_text, n_words, n_removed)`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, compared as they are. A word
    goes if it lies in a window of ``window`` words whose sequence also starts at
    any other place, in the same text or another; ``kept_text`` joins the others by
    single spaces. All windows are judged on the input. NULL and empty texts have
    no words. Repeated rows are repeated text, so each loses its long passages.
    Other columns of ``docs`` are not used.
    """
    docs = with_text_key(docs.select("doc_id", "text"))
    texts = docs.select(TEXT_KEY, "text")
    runs = repeated_runs(texts, _words, window, anchor)
    windows = settle(stored(_extended(texts, runs.mixed, window)), "seed", ["content"])
    joined = docs.join(by_text(runs.whole.union(windows.whole)), TEXT_KEY, "left").drop(TEXT_KEY)
    numbers = [StructField(name, LongType()) for name in ("n_words", "n_removed")]
    out = StructType([docs.schema["doc_id"], StructField("kept_text", StringType()), *numbers])
    return joined.mapInArrow(lambda batches: _remove(batches, window, out.names), out)


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated passages take, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
