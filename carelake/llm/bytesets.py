"""Vectorised words and hashes over the UTF-8 bytes of many texts at once.

Arrow hands a task its texts as one byte buffer with offsets. The helpers here work on that
buffer in chunks of about a megabyte, so their memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(ranges: list[tuple[int, int]], inside: bool) -> np.ndarray:
    """A 256-entry table that is ``inside`` for the bytes of ``ranges`` (ends included)."""
    table = np.full(256, not inside)
    for low, high in ranges:
        table[low : high + 1] = inside
    return table


#: Words are runs of anything but blanks and the five ASCII control blanks.
NON_BLANK = byte_class([(0x20, 0x20), (0x09, 0x0D)], inside=False)
#: Words are runs of ASCII letters and digits and of every non-ASCII character.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)], inside=True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Shorter batches of the same rows, so that a task holds less derived data at once."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``len + 1`` offsets; a null text is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text is a chunk of its own."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, high
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``2**bits``."""
    both = np.empty((2, 1 << bits), np.uint64)
    for row, base in zip(both, (BASE, INVERSE_BASE), strict=True):
        row[:] = base
        row[0] = 1
        np.cumprod(row, out=row)
    return both[0], both[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hash sums of a byte array, and the factors that make its slices comparable."""
    power, inverse = _powers(max(20, int(len(data) + 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums, inverse


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's first word number (``len + 1`` entries)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = inside[data]
    edges = offsets[offsets < len(data)]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[edges] = word[edges]
    stops = word.copy()
    stops[:-1] &= ~word[1:]
    last = offsets[offsets > 0] - 1
    stops[last] = word[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sums, inverse = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring 64-bit values."""
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, np.uint64(length))
    for step in range(length):
        total *= BASE
        total += values[step : step + count]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    Words are lower-cased (A-Z) runs of non-blank characters. A text of fewer words has its
    whole word sequence as one shingle; a text without words, or null, has none.
    """
    data, offsets = text_buffer(column)
    for low, high in chunks(data, offsets):
        part = LOWER[data[offsets[low] : offsets[high]]]
        starts, ends, first = words(part, offsets[low : high + 1] - offsets[low], NON_BLANK)
        hashes = word_hashes(part, starts, ends)
        runs = run_hashes(hashes, size)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - begin >= size:
                yield np.unique(runs[begin : end - size + 1])
            else:
                yield run_hashes(hashes[begin:end], end - begin) if end > begin else runs[:0]


def by_bucket(values: np.ndarray, *others: np.ndarray, buckets: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(bucket, [values, *others] of its rows), with equal values in one bucket."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        rows = order[cuts[b] : cuts[b + 1]]
        yield b, [column[rows] for column in (values, *others)]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.r_[starts, total])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every range, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())
