"""Hashing words and byte strings of whole batches of texts with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, which bounds the memory of a task.
SLICE_BYTES = 2 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random number for each byte value.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

IS_BREAK = np.zeros(256, bool)
IS_BREAK[[32, 9, 10, 11, 12, 13]] = True
#: Everything but letters and digits; bytes of other scripts count as letters.
IS_SIGN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def spread(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers so that every bit of the result depends on every bit given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: np.uint64 = BASE) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    return _powers(1 << max(16, int(size).bit_length()), int(base))[:size]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds of each text in them)``; NULL counts as empty.  A text is never cut."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        part = bounds[row : upto + 1]
        yield row, data[part[0] : part[-1]], part - part[0]
        row = upto


def word_values(
    data: np.ndarray, bounds: np.ndarray, is_break: np.ndarray = IS_BREAK
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words as hash terms, the place of each in its word, where words start, and text bounds.

    Words are runs of bytes that are not in ``is_break`` (default: ASCII white space);
    they end with their text.  A-Z are lowered.  The terms of a word, or of its first
    letters, add up to its hash.
    """
    inside = ~is_break[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[first] = inside[first]
    places = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[places])
    if not len(starts):
        return np.zeros(0, np.uint64), places, starts, np.zeros(len(bounds), np.int64)
    lengths = np.diff(starts, append=len(places))
    at = np.arange(len(places)) - np.repeat(starts, lengths)
    values = BYTE_VALUES[LOWER[data[places]]] * powers(int(lengths.max()))[at]
    return values, at, starts, np.searchsorted(places[starts], bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, is_break: np.ndarray = IS_BREAK) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of some texts, and the bounds of each text among the words."""
    values, _, starts, ends = word_values(data, bounds, is_break)
    return (spread(np.add.reduceat(values, starts)) if len(starts) else values), ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one run."""
    if len(words) < size:
        size = len(words)
        if not size:
            return words
    count = len(words) - size + 1
    total = np.full(count, np.uint64(size))
    for i in range(size):
        total = total * BASE + words[i : i + count]
    return spread(total)


class RollingHash:
    """Hashes of any substrings of one byte string."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * powers(len(self.sums), BASE_INVERSE)[starts]
        return spread(raw + np.asarray(ends - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Hash of the substring of ``length`` bytes at every place."""
        raw = (self.sums[length:] - self.sums[:-length]) * powers(len(self.sums), BASE_INVERSE)[:-length]
        return spread(raw + np.uint64(length))
