"""Passages that repeat across documents, found with a sparse suffix array over words.

A full suffix array has an entry for every word.  Here only suffixes at minimiser positions
are retained: among any ``WINDOW`` neighbouring runs of ``RUN`` words, the one with the lowest
hash.  Equal passages select equal positions, and any passage of ``MIN_WORDS`` words holds at
least one.  A retained suffix carries its run's hash and a one-byte code of each of the
``WINDOW`` words before and after the run.

Spark sorts the suffixes over all partitions, so a run that a third of all documents share is
spread over many tasks.  Each suffix is compared with its neighbours from other documents and
the match is extended right and left; where the codes reach no further, the next retained
suffix of the same passage continues.  Overlapping matches of a document join into one passage.
The codes make a match end one word late in about one of 255 cases.

A run that more documents hold than are compared, such as a license line, may part documents that
share the words around it as well.  For those of its suffixes whose match could be longer, every passage
of ``MIN_WORDS`` words about the run is hashed, and documents that share a hash share the passage.  That
takes a fixed number of rows for each suffix, however many documents hold the run.

Defined results for odd rows: null, empty and short texts have no passage; rows that share an
id are one document, whose repeats of itself are not reported; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendlens.llm.frames import saved
from attendlens.llm.wordarrays import text_slices, texts_of, windows, words_of

MIN_WORDS, RUN = 50, 25
WINDOW = MIN_WORDS - RUN + 1
NEIGHBOURS = 4
ROWS_OUT = 50_000
_SUFFIX = "run long, around binary, doc long, first_word long"
_MATCH = "doc long, first_word long, last_word long, other long, kind int, run long, around binary"
#: Kinds of rows that comparing neighbours gives: a match, a suffix at the border of a partition, and a
#: suffix of a crowded run whose match may be longer.
MATCH, BORDER, CROWDED = range(3)


def _sliding(values: np.ndarray, size: int, least: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = least(values[:-width], values[width:])
        width *= 2
    return least(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def minimisers(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places that hold the lowest hash of some ``WINDOW`` neighbours of one row."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64)
    lowest = _sliding(hashes, WINDOW, np.minimum)
    lowest[row[: len(lowest)] != row[WINDOW - 1 :]] = 0
    border = np.zeros(WINDOW - 1, np.uint64)
    return np.flatnonzero((_sliding(np.concatenate([border, lowest, border]), WINDOW, np.maximum) == hashes) & (hashes > 0))


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = words_of(texts_of(part.column("text")))
        hashes, at, row = windows(words, RUN)
        chosen = minimisers(hashes, row)
        at, row = at[chosen], row[chosen]
        codes = np.concatenate([(words.hashes % np.uint64(255)).astype(np.uint8) + np.uint8(1), np.zeros(1, np.uint8)])
        after = at[:, None] + RUN + np.arange(WINDOW)
        before = at[:, None] - 1 - np.arange(WINDOW)
        after[after >= words.rows[row + 1][:, None]] = -1
        before[before < words.rows[row][:, None]] = -1
        around = np.concatenate([codes[after], codes[before]], axis=1)
        flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * WINDOW), len(at), [None, pa.py_buffer(np.ascontiguousarray(around))])
        yield pa.RecordBatch.from_arrays([pa.array(hashes[chosen].view(np.int64)), flat.cast(pa.binary()), part.column("doc").take(pa.array(row)), pa.array(at - words.rows[row])], ["run", "around", "doc", "first_word"])


def _matches(run: np.ndarray, around: np.ndarray, doc: np.ndarray, first_word: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Of sorted suffixes, the longest match of at least ``MIN_WORDS`` words with one of the
    ``NEIGHBOURS`` nearest other documents before and after: doc, first word, end, other doc.  And the
    places of suffixes that could match further with documents beyond those."""
    n = len(run)
    change = np.flatnonzero((run[1:] != run[:-1]) | (doc[1:] != doc[:-1])) + 1
    group = np.searchsorted(change, np.arange(n), side="right")
    starts, ends = np.concatenate([[0], change]), np.concatenate([change, [n]])
    best, partner = np.zeros((2, n), np.int64), np.zeros(n, np.int64)
    for hop in range(1, NEIGHBOURS + 1):
        before, after = group - hop, group + hop
        for other in (np.where(before >= 0, ends[np.maximum(before, 0)] - 1, -1), np.where(after < len(starts), starts[after % len(starts)], -1)):
            one = np.flatnonzero((other >= 0) & (run[other] == run) & (doc[other] != doc))
            two = other[one]
            same = (around[one] == around[two]) & (around[one] > 0)
            right, left = (np.where(x.all(axis=1), WINDOW, x.argmin(axis=1)) for x in (same[:, :WINDOW], same[:, WINDOW:]))
            longer = (left + RUN + right >= MIN_WORDS) & (left + right > best[:, one].sum(axis=0))
            best[:, one[longer]] = left[longer], right[longer]
            partner[one[longer]] = doc[two[longer]]
    found = np.flatnonzero(best.any(axis=0))
    # The group that lies one further than the last one compared, before or after, has the same run, or
    # the partition ends there.
    near, far = starts[np.maximum(group - NEIGHBOURS - 1, 0)], starts[np.minimum(group + NEIGHBOURS + 1, len(starts) - 1)]
    crowded = ((run[near] == run) & (group > 0)) | ((run[far] == run) & (group < len(starts) - 1)) | (run == run[0]) | (run == run[-1])
    whole = (around > 0).sum(axis=1) <= best.sum(axis=0)
    return (doc[found], first_word[found] - best[0, found], first_word[found] + RUN + best[1, found], partner[found]), np.flatnonzero(crowded & ~whole)


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    around = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(-1, 2 * WINDOW)
    return table.column("run").to_numpy(), around, table.column("doc").to_numpy(), table.column("first_word").to_numpy()


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [x for x in batches if x.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    spans, crowded = _matches(*_columns(table))
    names = ["doc", "first_word", "last_word", "other", "kind", "run", "around"]
    none = pa.nulls(len(spans[0]))
    yield pa.RecordBatch.from_arrays([*map(pa.array, spans), _kinds(MATCH, len(none)), none.cast(pa.int64()), none.cast(pa.binary())], names)
    # The neighbours of the first and the last suffix lie in other partitions.
    for kind, places in ((BORDER, np.array([0, table.num_rows - 1])), (CROWDED, crowded)):
        for start in range(0, len(places), ROWS_OUT):
            some = table.take(places[start : start + ROWS_OUT]).combine_chunks().to_batches()[0]
            empty = pa.nulls(some.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([some["doc"], some["first_word"], empty, empty, _kinds(kind, some.num_rows), some["run"], some["around"]], names)


def _kinds(kind: int, rows: int) -> pa.Array:
    return pa.array(np.full(rows, kind, np.int32))


def _crowded_matches(suffixes: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words about the runs of ``suffixes`` that several documents share."""
    extra = MIN_WORDS - RUN
    each = suffixes.select("run", "around", "doc", "first_word", F.explode(F.sequence(F.lit(0), F.lit(extra))).alias("before"))
    right, left = F.expr(f"substring(around, 1, {extra} - before)"), F.expr(f"substring(around, {WINDOW + 1}, before)")
    # Codes are zero beyond the ends of a text.
    inside = F.expr(f"(before = {extra} or substring(around, {extra} - before, 1) != X'00') and (before = 0 or substring(around, {WINDOW} + before, 1) != X'00')")
    passages = each.where(inside).select(F.xxhash64("run", "before", right, left).alias("passage"), "doc", (F.col("first_word") - F.col("before")).alias("first_word"))
    shared = passages.groupBy("passage").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    other = F.when(F.col("doc") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return passages.join(shared, "passage").select("doc", "first_word", (F.col("first_word") + MIN_WORDS).alias("last_word"), other.alias("other"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Passages of at least 50 words of ``docs`` (text, ``id_column``: integer) that another
    document has too: id, ``first_word`` and ``n_words`` of the passage, ``other_id`` of one
    document that shares it."""
    spark = docs.sparkSession
    suffixes = docs.where(f"text is not null and `{id_column}` is not null").select(F.col(id_column).cast("long").alias("doc"), "text").mapInArrow(_suffixes, _SUFFIX)
    ordered = suffixes.orderBy("run", "around", "doc", "first_word")
    found = saved(ordered.mapInArrow(_compare_neighbours, _MATCH))
    # Two suffixes a partition: as few rows as there are tasks.
    edges = found.where(F.col("kind") == BORDER).orderBy("run", "around", "doc", "first_word").toArrow()
    spans = found.where(F.col("kind") == MATCH).select("doc", "first_word", "last_word", "other")
    spans = spans.union(_crowded_matches(found.where(F.col("kind") == CROWDED)))
    if edges.num_rows:
        across, _ = _matches(*_columns(edges))
        spans = spans.union(spark.createDataFrame(pa.table(dict(zip(spans.columns, across)))))
    return _joined(spans).select(F.col("doc").alias(id_column), "first_word", "n_words", "other_id")


def _joined(spans: DataFrame) -> DataFrame:
    """One row for each stretch of overlapping spans of a document."""
    ordered = Window.partitionBy("doc").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.groupBy("doc", "first_word", "last_word").agg(F.min("other").alias("other"))
    marked = spans.withColumn("new", F.coalesce((F.col("first_word") > reached).cast("int"), F.lit(1)))
    numbered = marked.withColumn("passage", F.sum("new").over(ordered))
    merged = numbered.groupBy("doc", "passage").agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("end"), F.min("other").alias("other_id"))
    return merged.withColumn("n_words", F.col("end") - F.col("first_word"))
