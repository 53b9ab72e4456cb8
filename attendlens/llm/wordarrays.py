"""Words of a column of texts as NumPy arrays.

Tasks receive texts as Arrow batches.  The functions here work on the UTF-8 bytes of many
texts at once, so per-word Python objects are never made.  A *word* is a run of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return.  Null texts count as
empty.  Memory is bounded by ``SLICE_BYTES`` or, if it is longer, by one text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Bytes hashed at a time, so that 64-bit copies of them stay in the processor's cache.
HASHED_BYTES = 1 << 17
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Texts(NamedTuple):
    """UTF-8 bytes of all rows, and where each row starts (one more entry for the end)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """A 64-bit hash, first byte and end byte of every word; ``rows`` holds the index of each
    row's first word, plus the number of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice fill ``SLICE_BYTES`` at most, or are one text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            filled = (ends[start - 1] if start else 0) + SLICE_BYTES
            stop = max(start + 1, int(np.searchsorted(ends, filled, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Arrow holds on to freed memory, which a long-lived Python worker would never return.
        pa.default_memory_pool().release_unused()


def texts_of(column: pa.Array) -> Texts:
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(whole[at[0] : at[-1]], at - at[0])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        factors = np.full(n, base)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base][:n]


def segment_hashes(data: np.ndarray, counted: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the counted bytes of each segment; segments run from one start to the next.

    ``starts`` must rise.  Segments are hashed in blocks of ``HASHED_BYTES`` or, if it is longer,
    one segment; a hash does not depend on where its segment stands.
    """
    edges = np.append(starts, len(data))
    hashes = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = edges[first]
        last = max(first + 1, int(np.searchsorted(edges, begin + HASHED_BYTES, side="right")) - 1)
        size = int(edges[last] - begin)
        at = starts[first:last] - begin
        terms = (data[begin : begin + size].astype(np.uint64) + np.uint64(1)) * counted[begin : begin + size] * _powers(_BASE, size)
        hashes[first:last] = np.add.reduceat(terms, at) * _powers(_BASE_INVERSE, size)[at]
        first = last
    return mix(hashes)


def words_of(texts: Texts) -> Words:
    data, offsets = texts
    solid = ~IS_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    first[borders] = solid[borders]
    last[borders - 1] = solid[borders - 1]
    starts = np.flatnonzero(first)
    return Words(segment_hashes(data, solid, starts), starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def row_of_each(rows: np.ndarray) -> np.ndarray:
    """The row number of every item, given where each row's items start."""
    return np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one row: hash, index of its first word, row."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for place in range(size):
        rolled *= _BASE
        rolled += words.hashes[place : place + count]
    row = row_of_each(words.rows)
    inside = np.flatnonzero(row[:count] == row[size - 1 :])
    return mix(rolled[inside]), inside, row[inside]


def sums_by_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` over each row's span."""
    total = np.zeros(len(marks) + 1, np.float64 if marks.dtype.kind == "f" else np.int64)
    np.cumsum(marks, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
