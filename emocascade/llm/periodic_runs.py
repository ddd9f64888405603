"""Finds and collapses periodic runs of words, such as a phrase repeated over and over.

A run is a stretch of words that repeats with a period and that no neighbouring
word continues. Every word of a run occurs in it at least twice, so:

1. *Recursive frequency splitting.* A word that occurs once in its segment of a
   text belongs to no run and splits the segment. Words can become lone ones in
   the smaller segments, so the pieces are split again until none changes.
   Ordinary prose falls apart into pieces too short to hold a run.
2. *Lag scan.* In what survives, each lag ``q`` is tried at every ``q``-th word
   only: a run of period ``q`` holds two such words, ``q`` apart. Pairs of equal
   words are extended to both sides by comparing hashes of word ranges. A segment
   of ``m`` words takes about ``m ln m`` comparisons, however periodic it is.

All of it works on arrays over many texts at once; texts never meet, so there is
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emocascade.llm.repeats import counted_up
from emocascade.llm.text_arrays import SPACED_WORD, RollingHash, find_words, text_slices, word_hashes

LEAST_WORDS = 12
#: Pairs of words that the lag scan compares at once; bounds its memory.
PAIRS_AT_ONCE = 2 << 20

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Segments(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray


def split_by_frequency(values: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> Segments:
    """The segments of each row in which every word occurs at least twice.

    Whether a word is alone follows from the nearest equal words before and after
    it, which are found once. Only segments that were split are looked at again.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    starts, ends = bounds[:-1], bounds[1:]
    stable = [Segments(starts[:0], ends[:0])]
    while True:
        long = ends - starts >= least
        starts, ends = starts[long], ends[long]
        if not len(starts):
            return Segments(*map(np.concatenate, zip(*stable)))
        segment, place = counted_up(starts, ends - starts)
        joins = (before[place] >= starts[segment]) | (after[place] < ends[segment])
        whole = np.logical_and.reduceat(joins, np.cumsum(ends - starts) - (ends - starts))
        stable.append(Segments(starts[whole], ends[whole]))
        joins &= ~whole[segment]
        change = segment[1:] != segment[:-1]
        opens = joins & np.concatenate(([True], change | ~joins[:-1]))
        closes = joins & np.concatenate((change | ~joins[1:], [True]))
        starts, ends = place[opens], place[closes] + 1


def _agreement(rolling: RollingHash, a: np.ndarray, lag: np.ndarray, limit: np.ndarray, side: int) -> np.ndarray:
    """How many words next to ``a`` equal those ``lag`` further on, after (1) or before (-1) it."""
    low, high = np.zeros_like(limit), limit.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_] + 1) // 2
        equal = _same_words(rolling, a[open_], lag[open_], middle, side)
        low[open_[equal]] = middle[equal]
        high[open_[~equal]] = middle[~equal] - 1
    return low


def _same_words(rolling: RollingHash, a: np.ndarray, lag: np.ndarray, size: np.ndarray, side: int) -> np.ndarray:
    first = a if side > 0 else a - size
    return rolling.ranges(first, first + size) == rolling.ranges(first + lag, first + lag + size)


class Runs(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def scan_lags(values: np.ndarray, segments: Segments, least: int = LEAST_WORDS) -> Runs:
    """All runs of at least ``least`` words and two periods, by start and then period."""
    rolling = RollingHash(values)
    sizes = segments.ends - segments.starts
    segment, lags = counted_up(np.ones_like(sizes), sizes // 2)
    pairs = (sizes[segment] - 1) // lags
    total = np.concatenate(([0], np.cumsum(pairs)))
    found, at = [np.zeros((0, 3), np.int64)], 0
    while at < len(lags):
        to = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        lag_of, turn = counted_up(np.zeros(to - at, np.int64), pairs[at:to])
        lag = lags[at:to][lag_of]
        own = segment[at:to][lag_of]
        a = segments.starts[own] + turn * lag
        at = to
        equal = np.flatnonzero(values[a] == values[a + lag])
        a, lag, own = a[equal], lag[equal], own[equal]
        # The agreeing words on both sides must add up to a period, so one side has half of it.
        half = (np.maximum(least - lag, lag) + 1) // 2
        room_after, room_before = segments.ends[own] - a - lag, a - segments.starts[own]
        likely = np.zeros(len(a), bool)
        for side, room in ((1, room_after), (-1, room_before)):
            fits = np.flatnonzero(room >= half)
            likely[fits] |= _same_words(rolling, a[fits], lag[fits], half[fits], side)
        a, lag, room_after, room_before = a[likely], lag[likely], room_after[likely], room_before[likely]
        start = a - _agreement(rolling, a, lag, room_before, -1)
        end = a + lag + _agreement(rolling, a, lag, room_after, 1)
        enough = end - start >= np.maximum(least, 2 * lag)
        found.append(np.unique(np.stack((start, end, lag), 1)[enough], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats with multiples of its period: the smallest one counts.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return Runs(*runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _collapse(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for part in text_slices(texts):
            words = find_words(part, SPACED_WORD)
            values, bounds = word_hashes(part, words), words.bounds
            runs = scan_lags(values, split_by_frequency(values, bounds, least), least)
            change = np.zeros(len(values) + 1, np.int64)
            np.add.at(change, runs.starts + runs.periods, 1)
            np.add.at(change, runs.ends, -1)
            kept = np.cumsum(change[:-1]) == 0
            data, texts_kept = part.data.tobytes(), []
            for i in range(part.hi - part.lo):
                own = data[part.offsets[i] : part.offsets[i + 1]].split()
                stays = kept[bounds[i] : bounds[i + 1]]
                texts_kept.append(b" ".join(own if stays.all() else compress(own, stays)))
            row = np.searchsorted(bounds, runs.starts, "right") - 1
            places = [runs.starts - bounds[row], runs.ends - runs.starts, runs.periods]
            cells = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in places], fields=list(RUN_TYPE))
            ends = np.searchsorted(row, np.arange(part.hi - part.lo + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[part.lo : part.hi],
                    pa.array(texts_kept, pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends), cells),
                ],
                names=["doc_id", "kept_text", "runs"],
            )


def collapse_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, kept_text, runs)`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, compared as they are and
    numbered from 0. ``runs`` lists ``(start, length, period)`` of every run of at
    least ``least`` words and two periods, by start and then period. ``kept_text``
    keeps the first period of each run: a word goes if any run holds it later on.
    The others are joined by single spaces. NULL and empty texts have no words.
    Rows are judged one by one, so repeated rows give repeated results. Other
    columns of ``docs`` are not used.
    """
    docs = docs.select("doc_id", "text")
    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept_text string, "
    runs = "runs array<struct<start: bigint, length: bigint, period: bigint>>"
    return docs.mapInArrow(lambda batches: _collapse(batches, least), out + runs)


def _longest(field: str) -> Column:
    """A field of the longest run, the leftmost and then that of the smallest period among equals."""
    return F.expr(f"array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period))).{field}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    longest = collapse_periodic_runs(docs).select(
        "*", _longest("length").alias("length"), (-_longest("start")).alias("start"), (-_longest("period")).alias("period")
    )
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
