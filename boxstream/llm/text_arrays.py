"""Words of many texts at once, as numpy arrays over an Arrow column's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in groups of about this many bytes, which bounds the
# memory that the arrays of one step take. A longer text forms its own group.
GROUP_BYTES = 1 << 21

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_rng = np.random.default_rng(20)
# A random odd 64-bit number for every byte; capital A to Z count as small letters.
BYTE_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def all_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets: text i is bytes[offsets[i]:offsets[i + 1]]. Null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of rows of bounded size.

    Yields (first row, row after the last, bytes, offsets) as all_bytes() has them.
    """
    data, offsets = all_bytes(column)
    n = len(column)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every word, and for every text the number of words before it.

    A word is a run of bytes that are no separators, within one text.
    """
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """A 64-bit hash of every word; A to Z and a to z count as equal.

    Words are hashed `at_once` at a time, since each byte takes several numbers.
    """
    out = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), at_once):
        begins, sizes = starts[i : i + at_once], lengths[i : i + at_once]
        first = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum()), dtype=np.int64) - np.repeat(first, sizes)
        weights = mix((np.arange(int(sizes.max()), dtype=np.uint64) + np.uint64(1)) * _STEP) | np.uint64(1)
        values = BYTE_CODES[data[np.repeat(begins, sizes) + place]] * weights[place]
        out[i : i + at_once] = mix(np.add.reduceat(values, first))
    return out


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` words, in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = (total ^ words[i : i + n]) * _STEP
        total ^= total >> np.uint64(29)
    return mix(total)
