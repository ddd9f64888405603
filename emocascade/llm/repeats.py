"""Finds every window of fixed length that occurs more than once in a corpus.

A text is a sequence of units (words or bytes). Comparing all windows would
move several times the corpus, and comparing pairs of texts grows with the
square of a group of copies. Instead:

1. Each window is put under its smallest seed, a short sequence hashed with a
   rolling hash. Neighbouring windows with the same seed form one run, so a run
   stands for many windows, and equal windows always lie under equal seeds.
2. Runs whose seed occurs once hold no repeat. The others are counted by their
   whole content: runs that occur twice are repeated in full, which settles the
   inside of copies at one small row per run.
3. Where one seed has runs of different content, a repeat begins or ends. One run
   of each content is then extended from its seed, window by window.

Counts are aggregated before each shuffle and joined back, so a passage in a
third of all texts is neither gathered in one task nor paired with itself. Texts
are told apart by a hash of their id and content: repeated rows count as
occurrences, and all get the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emocascade.llm.storage import stored
from emocascade.llm.text_arrays import SLICE_BYTES, RollingHash, TextSlice, signed, text_slices, windows_in_rows

#: Maps a slice of text to one 64-bit value per unit, and the units' bounds by row.
Units = Callable[[TextSlice], tuple[np.ndarray, np.ndarray]]

TEXT_KEY = "_text_key"
RUNS = "_text_key long, seed long, content long, first int, last int"


class Runs(NamedTuple):
    row: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seed: np.ndarray
    content: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def seed_runs(values: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> Runs:
    """The runs of windows of ``length`` units that share their smallest seed.

    ``first`` and ``last`` are the first units of a run's outer windows, counted
    from the row's start.
    """
    n = len(values)
    if n < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))
    rolling = RollingHash(values)
    seeds = rolling.windows(seed)
    # The place in the low bits makes ties fall to the leftmost seed, in every copy alike.
    bits = np.uint64(max(1, int(n).bit_length()))
    placed = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    smallest = sliding_minimum(placed, length - seed + 1)
    inside = windows_in_rows(bounds, n, length)[: len(smallest)]
    change = np.empty(len(smallest) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(smallest[1:], smallest[:-1], out=change[1:-1])
    change[1:-1] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    place = (smallest[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(bounds, first, "right") - 1
    return Runs(row, first - bounds[row], last - bounds[row], seeds[place], rolling.ranges(first, last + length))


def find_runs(texts: DataFrame, units: Units, length: int, seed: int, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row for each run of windows of ``texts`` (``_text_key, text``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(TEXT_KEY).to_numpy()
            for part in text_slices(batch.column("text"), slice_bytes):
                found = seed_runs(*units(part), length, seed)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[part.lo : part.hi][found.row]),
                        signed(found.seed),
                        signed(found.content),
                        pa.array(found.first.astype(np.int32)),
                        pa.array(found.last.astype(np.int32)),
                    ],
                    names=[TEXT_KEY, "seed", "content", "first", "last"],
                )

    return texts.mapInArrow(scan, RUNS)


class Settled(NamedTuple):
    whole: DataFrame
    mixed: DataFrame


def settle(rows: DataFrame, group: str, content: list[str]) -> Settled:
    """Parts rows by whether their content occurs again within their group.

    ``rows`` has ``n``, how often a row stands for the same content, and its place
    in ``_text_key, first, last``. ``whole``: places of single rows whose content
    occurs again. ``mixed``: one row of each content, with the summed ``n``, of
    groups that hold several contents.
    """
    kinds = rows.groupBy(group, *content).agg(
        F.sum("n").alias("n"), F.min(F.struct(TEXT_KEY, "first", "last")).alias("one")
    )
    whole = rows.where("n = 1").join(kinds.where("n > 1").select(group, *content), [group, *content], "left_semi")
    several = kinds.groupBy(group).agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select(group)
    mixed = kinds.join(several, group, "left_semi").select(group, *content, "n", "one.*")
    return Settled(whole.select(TEXT_KEY, "first", "last"), mixed)


def repeated_runs(texts: DataFrame, units: Units, length: int, seed: int, slice_bytes: int = SLICE_BYTES) -> Settled:
    """Runs that are repeated in full, and one of each content where repeats begin or end."""
    runs = find_runs(texts, units, length, seed, slice_bytes)
    again = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("seed")
    return settle(stored(runs.join(again, "seed", "left_semi").withColumn("n", F.lit(1))), "seed", ["content"])


def by_text(spans: DataFrame) -> DataFrame:
    """``(_text_key, spans)``: the first and last starts of each text's repeated windows."""
    return spans.groupBy(TEXT_KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Adds a hash that tells rows apart by id and text; equal rows share it."""
    return docs.withColumn(TEXT_KEY, F.xxhash64("doc_id", "text"))


def runs_of_slice(runs: pa.ListArray, part: TextSlice) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The row (within the slice) and the fields of each run that a list column holds."""
    own = runs.slice(part.lo, part.hi - part.lo)
    flat = own.flatten()
    rows = np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy()))
    return rows, {f.name: flat.field(f.name).to_numpy(zero_copy_only=False) for f in flat.type}


def counted_up(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``first[i]``, the ``sizes[i]`` numbers from it on, with the index ``i`` of each."""
    which = np.repeat(np.arange(len(first)), sizes)
    return which, first[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def covered_units(spans: pa.Scalar, n_units: int, length: int) -> np.ndarray | None:
    """Marks the units that repeated windows cover, or None if there are none."""
    if not spans.is_valid or not len(spans.values):
        return None
    change = np.zeros(n_units + 1, np.int64)
    np.add.at(change, spans.values.field("first").to_numpy(), 1)
    np.add.at(change, spans.values.field("last").to_numpy() + length, -1)
    return np.cumsum(change[:-1]) > 0
