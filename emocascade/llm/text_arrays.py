"""Words and hashes of whole Arrow batches of text, as NumPy arrays.

Tasks receive text as Arrow batches. These helpers look at the UTF-8 bytes of
many rows at once: they find words by a table of 256 byte classes and hash
words or word sequences with rolling sums modulo 2**64, so no Python loop runs
per word. NULL text counts as empty. Rows are taken in slices of about
``SLICE_BYTES`` of text; memory follows that size, or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: One value per byte; the second table gives A-Z the values of a-z.
BYTE_VALUES = _byte_values()
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Bytes of words that white space separates (space, and tab to carriage return).
SPACED_WORD = np.ones(256, bool)
SPACED_WORD[[32, 9, 10, 11, 12, 13]] = False

#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
LETTER_WORD = np.zeros(256, bool)
LETTER_WORD[48:58] = LETTER_WORD[65:91] = LETTER_WORD[97:123] = LETTER_WORD[128:] = True


class TextSlice(NamedTuple):
    """Rows ``lo`` to ``hi`` of a batch; ``offsets`` bound their bytes in ``data``."""

    lo: int
    hi: int
    offsets: np.ndarray
    data: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The bytes of a string column, in slices of whole rows."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield TextSlice(lo, hi, offsets[lo : hi + 1] - offsets[lo], data[offsets[lo] : offsets[hi]])
        lo = hi


class Words(NamedTuple):
    """Byte spans of all words of a slice; row ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(part: TextSlice, word_bytes: np.ndarray) -> Words:
    """Runs of bytes of one class; ``word_bytes`` gives each byte's class, 0 between words."""
    inside = word_bytes[part.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(part.offsets), np.int64))
    cuts = part.offsets[1:-1]
    gap = np.zeros(1, inside.dtype)
    before = np.concatenate((gap, inside[:-1]))
    before[cuts[cuts < len(inside)]] = 0
    after = np.concatenate((inside[1:], gap))
    after[cuts[cuts > 0] - 1] = 0
    in_word = inside != 0
    starts = np.flatnonzero(in_word & (inside != before))
    ends = np.flatnonzero(in_word & (inside != after)) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


class RollingHash:
    """Hashes of any ranges of a sequence of 64-bit values, from running sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(n + 1, np.uint64)
        np.multiply(values, powers[:n], out=powers[:n])
        np.cumsum(powers[:n], out=self._sums[1:])
        powers[:] = _BASE_INVERSE
        powers[0] = 1
        self._shift = np.cumprod(powers, out=powers)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each ``width`` consecutive values."""
        if len(self._sums) <= width:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:-width]) * self._shift[:-width])


def word_hashes(part: TextSlice, words: Words, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes in any text."""
    return RollingHash(byte_values[part.data]).ranges(words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of each run of ``n`` words that lies in one row."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total *= np.uint64(_BASE)
        total += hashes[j : j + count]
    at = np.flatnonzero(windows_in_rows(bounds, len(hashes), n)[:count])
    return at, mix(total[at])


def windows_in_rows(bounds: np.ndarray, n_units: int, width: int) -> np.ndarray:
    """Marks each unit at which a window of ``width`` units starts and stays in its row."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n_units)
    return left >= width


def signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(hashes.view(np.int64))
