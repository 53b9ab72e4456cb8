"""Benchmark decontamination: documents that contain a benchmark passage, edited or not.

A passage of n bytes that occurs with at most e edits shares at least ``n - q + 1 - q * e`` of
its q-grams with the text, all on neighbouring diagonals (the q-gram lemma; Rasmussen, Stoye
and Myers, 2006).  Every document is scanned for q-grams of the passages; hits are counted in
overlapping bands of diagonals; bands that reach the bound are verified by an alignment that
stays inside the band.  The edit budget is ``EDIT_SHARE`` of the passage.

A q-gram that a passage repeats often, such as a run of dashes, would hit on very many diagonals, so
it does not count; the bound falls by as many.  Passages that hold little else are looked for
differently: a stretch of text with enough of their q-grams, on whatever diagonals, is aligned.

Texts are compared as UTF-8 bytes with ASCII letters in lower case and white space as spaces.
Passages go to the tasks in blocks of at most ``BLOCK_BYTES``, one scan of the documents a
block.  Between scans the documents are saved, so a task's memory does not grow with the benchmark.

Defined results for odd rows: null and empty texts contain nothing; passages that are null or
shorter than ``Q`` bytes are no evidence and are skipped; repeated documents are each reported;
repeated passages are each reported; without passages no document is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import append_columns, saved
from attendlens.llm.wordarrays import IS_SPACE, Texts, mix, texts_of

#: With ten bytes, one edit leaves a q-gram of the shortest passage that allows one.
Q, EDIT_SHARE = 10, 0.05
#: How often a passage may hold a q-gram that counts.
OFTEN = 4
#: Diagonals aligned at a time when a passage has no band.
ALIGNED = 1 << 14
BLOCK_BYTES = 1 << 23
FOUND = "array<struct<item_id:long,first_char:long,edits:long>>"
_FILTER_BITS = 22
_NO_ID = -(1 << 63)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[list(range(ord("A"), ord("Z") + 1))] += 32
_FOLD[IS_SPACE] = 32


def edit_budget(length: int) -> int:
    return int(length * EDIT_SHARE)


def _quick_grams(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``Q`` bytes from each place on."""
    count = max(0, len(data) - Q + 1)
    if not count:
        return np.zeros(0, np.uint32)
    packed = np.empty(len(data) - 3, np.uint32)
    for start in range(4):
        whole = (len(data) - start) // 4
        packed[start::4] = data[start : start + 4 * whole].view(np.uint32)
    rolled = packed[:count] * np.uint32(0x9E3779B1)
    for place, factor in zip((4, Q - 4), (0x85EBCA77, 0xC2B2AE3D)):
        rolled += packed[place : place + count] * np.uint32(factor)
    return rolled


def _grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from each of the places ``at`` on."""
    rolled = np.zeros(len(at), np.uint64)
    for place in range(Q):
        rolled = (rolled + data[at + place]) * _FACTOR
    return mix(rolled)


class PassageIndex:
    """Sorted q-grams of a block of passages, with the passage and place of each."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = np.array([_NO_ID if x is None else x for x, _ in items], np.int64)
        self.texts = [_FOLD[np.frombuffer(text.encode(), np.uint8)] for _, text in items]
        self.budget = np.array([edit_budget(len(x)) for x in self.texts], np.int64)
        grams = [_grams(x, np.arange(len(x) - Q + 1)) for x in self.texts]
        counted = [self._counted(x) for x in grams]
        self.bound = np.array([x.sum() for x in counted]) - Q * self.budget
        # What must be left of all q-grams, wherever they stand.
        self.repetitive = {k: (np.unique(grams[k]), len(grams[k]) - Q * int(self.budget[k])) for k in np.flatnonzero(self.bound < 1).tolist()}
        for k in self.repetitive:
            counted[k][:] = False
        keys, item = np.concatenate([x[c] for x, c in zip(grams, counted)]), np.repeat(np.arange(len(grams)), [c.sum() for c in counted])
        place = np.concatenate([np.flatnonzero(c) for c in counted])
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        for text in self.texts:
            self.present[_quick_grams(text) >> np.uint32(32 - _FILTER_BITS)] = True

    @staticmethod
    def _counted(grams: np.ndarray) -> np.ndarray:
        """Which q-grams of a passage it holds at most ``OFTEN`` times."""
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        return times[which] <= OFTEN

    def regions(self, texts: Texts) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, first and last diagonal) of the bands with enough shared q-grams; a
        diagonal is the place in the row minus the place in the passage."""
        at = np.flatnonzero(self.present[_quick_grams(texts.data) >> np.uint32(32 - _FILTER_BITS)])
        grams = _grams(texts.data, at)
        low, high = np.searchsorted(self.keys, grams), np.searchsorted(self.keys, grams, side="right")
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        row = np.searchsorted(texts.offsets, at, side="right") - 1
        inside = at + Q <= texts.offsets[row + 1]
        at, row, entry = at[inside], row[inside], entry[inside]
        item = self.item[entry]
        # Few pairs of a row and a passage share enough q-grams on all diagonals together.
        _, pair, shared = np.unique(row * len(self.ids) + item, return_inverse=True, return_counts=True)
        enough = shared[pair] >= self.bound[item]
        at, row, entry, item = at[enough], row[enough], entry[enough], item[enough]
        diagonal = at - texts.offsets[row] - self.place[entry]
        step = self.budget[item] + 1
        bands = [np.stack([row, item, diagonal // step - back]) for back in (0, 1)]
        found, hits = np.unique(np.concatenate(bands, axis=1), axis=1, return_counts=True) if len(at) else (np.zeros((3, 0), np.int64), np.zeros(0))
        for one, which, band in found[:, hits >= self.bound[found[1]]].T:
            width = int(self.budget[which]) + 1
            yield int(one), int(which), int(band) * width, (int(band) + 2) * width - 1

    def search(self, texts: Texts) -> list[dict[int, tuple[int, int]]]:
        """For each row, the passages that it holds: place of the first byte and edits."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts.offsets) - 1)]
        for row, item, first, last in self.regions(texts):
            data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            edits, place = banded_edits(self.texts[item], data, first, last)
            if edits <= self.budget[item] and edits < found[row].get(item, (0, np.inf))[1]:
                found[row][item] = (place, edits)
        for item, (grams, least) in self.repetitive.items():
            for row, first, last in self._stretches(texts, grams, least, int(self.budget[item])):
                data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
                place, edits = self._align(item, data, first, last)
                if edits <= self.budget[item] and edits < found[row].get(item, (0, np.inf))[1]:
                    found[row][item] = (place, edits)
        return found

    def _stretches(self, texts: Texts, grams: np.ndarray, least: int, budget: int) -> Iterator[tuple[int, int, int]]:
        """(row, first and last place) of parts that hold ``least`` of the ``grams`` or more, no further
        apart than the edits of a passage can part them."""
        at = np.flatnonzero(self.present[_quick_grams(texts.data) >> np.uint32(32 - _FILTER_BITS)])
        found = _grams(texts.data, at)
        at = at[grams[np.minimum(np.searchsorted(grams, found), len(grams) - 1)] == found]
        row = np.searchsorted(texts.offsets, at, side="right") - 1
        inside = at + Q <= texts.offsets[row + 1]
        at, row = at[inside], row[inside]
        cuts = np.flatnonzero((np.diff(at) > (Q + 1) * (budget + 1)) | (np.diff(row) > 0)) + 1
        for first, end in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]])):
            if end - first >= least:
                start = texts.offsets[row[first]]
                yield int(row[first]), int(at[first] - start), int(at[end - 1] - start)

    def _align(self, item: int, data: np.ndarray, first: int, last: int) -> tuple[int, int]:
        """Place and edits of a passage that lies about ``first`` to ``last``: the first place within
        the budget."""
        budget, best = int(self.budget[item]), (0, len(self.texts[item]))
        start = first - len(self.texts[item]) - budget
        while start <= last + budget and best[1] > budget:
            edits, place = banded_edits(self.texts[item], data, start, min(start + ALIGNED, last + budget))
            best = min(best, (place, edits), key=lambda found: found[1])
            start += ALIGNED - 2 * budget
        return best


def banded_edits(passage: np.ndarray, data: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``data``, on the diagonals ``first`` to
    ``last`` only, and where that part starts (to within the edits)."""
    width = last - first + 1
    padded = np.zeros(len(passage) + width, np.int64)
    begin, end = max(0, first), min(len(data), first + len(padded))
    padded[begin - first : max(begin, end) - first] = data[begin : max(begin, end)]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for place, byte in enumerate(passage):
        change = cost + (padded[place : place + width] != byte)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), max(0, first + best)


def _blocks(benchmark: DataFrame, id_column: str) -> Iterator[list[tuple[int, str]]]:
    """Passages in blocks of bounded size; only one block is on the driver at a time."""
    block, size = [], 0
    for row in benchmark.where(F.octet_length("text") >= Q).select(F.col(id_column).cast("long"), "text").toLocalIterator():
        if size + len(row[1].encode()) > BLOCK_BYTES and block:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1].encode())
    if block:
        yield block


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, item_column: str = "item_id") -> DataFrame:
    """Add ``contamination`` to ``docs`` (text): the passages of ``benchmark`` (text,
    ``item_column``) that each text holds, with their first character and edits."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_char", pa.int64()), ("edits", pa.int64())]))
    columns = []
    for number, block in enumerate(_blocks(benchmark, item_column)):
        if number:
            docs = saved(docs)
        shared = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))
        columns.append(f"__block_{number}")

        def scan(part: pa.RecordBatch, shared=shared, name=columns[-1]) -> dict[str, pa.Array]:
            data, offsets = texts_of(part.column("text"))
            rows = []
            for row, items in enumerate(shared.value.search(Texts(_FOLD[data], offsets))):
                # Bytes that continue a character are not counted.
                chars = {place: int(((data[offsets[row] : offsets[row] + place] & 0xC0) != 0x80).sum()) for place, _ in items.values()}
                rows.append([{"item_id": None if shared.value.ids[k] == _NO_ID else int(shared.value.ids[k]), "first_char": chars[place], "edits": edits} for k, (place, edits) in sorted(items.items())])
            return {name: pa.array(rows, kind)}

        docs = append_columns(docs, scan, {columns[-1]: FOUND})
    found = reduce(F.concat, map(F.col, columns)) if columns else F.array().cast(FOUND)
    return docs.withColumn("contamination", found).drop(*columns)
