"""Near-duplicate classes of documents by ProbMinHash sketches of weighted word shingles.

A shingle is a run of five words, weighted by how often the text has it.  Each shingle is a
Poisson process whose rate is its weight; an arrival falls into one of ``REGISTERS`` registers,
and a register keeps the shingle that arrived first.  Two texts then agree in a register with
the probability Jaccard similarity of their shingles (Ertl, "ProbMinHash", 2020).  A shingle
stops as soon as its next arrival is later than every register's first.

Registers are cut into bands; texts that agree in a whole band share a bucket.  First, every
member of a bucket is compared with two representatives: the member that shares most buckets with
others (the likely original of a group of edited copies) and the one with the lowest node number.
Candidates whose sketches agree well enough are verified on their weighted shingles, and links of
at least ``similarity`` join classes as connected components.

Then each bucket that still holds several classes is finished exactly: every member outside its
largest class is compared with all members of other classes.  Such members form blocks of ``BLOCK``,
and the bucket streams past each block, which holds an index of its shingles and returns only links
that join classes.  So no pair of a bucket is left out, and none is written unless it joins classes.
Exact copies are one node from the start, so a huge group of copies costs one sketch.

Defined results for odd rows: a null text is in a class of its own; texts without words are
equal only to identical ones; a text of under five words is a single shingle; repeated rows
share a class.  A class is named by its smallest id, null if all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import saved
from attendlens.llm.wordarrays import Words, mix, text_slices, texts_of, windows, words_of
from attendlens.operators.graph import star_components

SHINGLE_WORDS = 5
REGISTERS, BAND_REGISTERS = 80, 4
#: Sketch agreement below the similarity asked for that still gets verified: over four
#: standard deviations of the estimate at 0.8.
SLACK = 0.2
#: Members of a bucket that are compared with the rest of it at a time.
BLOCK = 256


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, ordered by row: hash, row, weight."""
    hashes, _, row = windows(words, SHINGLE_WORDS)
    counts = np.diff(words.rows)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        ordered = np.array([mix(np.cumsum(mix(words.hashes[words.rows[k] : words.rows[k + 1]]) * np.arange(1, counts[k] + 1, dtype=np.uint64)))[-1] for k in short])
        hashes, row = np.concatenate([hashes, ordered]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return hashes[first], row[first], np.diff(np.append(first, len(hashes)))


def sketches(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """The shingle that arrives first in each register of each row, as 16 bits of its hash."""
    earliest = np.full(rows * REGISTERS, np.inf)
    winner = np.zeros(rows * REGISTERS, np.uint16)
    time = np.zeros(len(hashes))
    arrival = 0
    while len(hashes):
        arrival += 1
        draw = mix(hashes + np.uint64(arrival * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        register = row * REGISTERS + (mix(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        winner[register[won]] = (hashes[won] >> np.uint64(20)).astype(np.uint16)
        last = earliest.reshape(rows, REGISTERS).max(axis=1)
        going = time < last[row]
        hashes, row, weight, time = hashes[going], row[going], weight[going], time[going]
    return winner.reshape(rows, REGISTERS)


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        words = words_of(texts_of(part.column("text")))
        found = sketches(*shingles(words), part.num_rows)
        some = np.diff(words.rows) > 0
        sketch = pa.array([x.tobytes() if has else None for x, has in zip(found, some)], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("node"), sketch], ["node", "sketch"])


def _set_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text, one element for each time a shingle occurs, so that the Jaccard
    similarity of two sets is the weighted one of the texts."""
    for part in text_slices(batches):
        hashes, row, weight = shingles(words_of(texts_of(part.column("text"))))
        time = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        hashes, row = mix(np.repeat(hashes, weight) + time.astype(np.uint64)), np.repeat(row, weight)
        edges = np.searchsorted(row, np.arange(part.num_rows + 1))
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        sets = pa.array([low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("node"), sets], ["node", "shingles"])


def _agreeing(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            left, right = (np.frombuffer(b"".join(part.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in ("sketch_u", "sketch_v"))
            yield part.select(["u", "v"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return run


def _similar(least: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keep = []
            for one, other in zip(part.column("shingles_u").to_pylist(), part.column("shingles_v").to_pylist()):
                a, b = np.frombuffer(one, np.uint32), np.frombuffer(other, np.uint32)
                shared = len(np.intersect1d(a, b))
                keep.append(shared >= least * (len(a) + len(b) - shared))
            yield part.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Block:
    """Some members of a bucket, to compare all of its members with."""

    def __init__(self, least: float):
        self.least = least
        self.nodes: list[int] = []
        self.classes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.elements: np.ndarray | None = None
        self.joined: dict[int, int] = {}

    def _class(self, name: int) -> int:
        while name in self.joined:
            name = self.joined[name]
        return name

    def links(self, node: int, component: int, shingles_: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of ``node`` that join classes which no earlier link has joined."""
        if self.elements is None:
            self.sizes = np.array([len(s) for s in self.sets])
            everything = np.concatenate(self.sets)
            order = np.argsort(everything, kind="stable")
            self.elements, self.owners = everything[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
            self.sets = []
        first, last = np.searchsorted(self.elements, shingles_), np.searchsorted(self.elements, shingles_, side="right")
        found = last - first
        at = np.arange(found.sum()) + np.repeat(first - (np.cumsum(found) - found), found)
        shared = np.bincount(self.owners[at], minlength=len(self.sizes))
        for k in np.flatnonzero(shared >= self.least * (self.sizes + len(shingles_) - shared)):
            one, other = self._class(self.classes[k]), self._class(component)
            if one != other:
                self.joined[one] = other
                yield self.nodes[k], node


def _joining(least: float):
    """Links between members of sorted (bucket, block, late, node, component, shingles): those that
    are not ``late`` form the block, those that are stream past it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, _Block(least)
        for batch in batches:
            found = []
            for bucket, number, late, node, component, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, number) != key:
                    key, block = (bucket, number), _Block(least)
                elements = np.frombuffer(packed, np.uint32)
                if late:
                    found += block.links(node, component, elements)
                else:
                    block.nodes.append(node)
                    block.classes.append(component)
                    block.sets.append(elements)
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return run


def _with_both(pairs: DataFrame, nodes: DataFrame, value: str) -> DataFrame:
    for end in ("u", "v"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
    return pairs


def _pairs(members: DataFrame) -> DataFrame:
    """Different (u, v), the larger node first, of ``members`` (node, other)."""
    return members.select(F.greatest("node", "other").alias("u"), F.least("node", "other").alias("v")).distinct()


def _candidates(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(u, v): each member of a shared bucket with the bucket's representatives; and (bucket,
    node): the members that are not representatives."""
    width = 2 * BAND_REGISTERS
    band = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1))).alias("band")
    members = sketched.select("node", "sketch", band).select("node", F.xxhash64("band", F.expr(f"substring(sketch, band * {width} + 1, {width})")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(members.join(shared, "bucket"))
    ranked = members.join(members.groupBy("node").agg(F.sum("n").alias("links")), "node")
    chosen = ranked.groupBy("bucket").agg(F.max_by("node", F.struct("links", "node")).alias("centre"), F.min("node").alias("lowest"))
    compared = saved(ranked.join(chosen, "bucket").select("bucket", "node", "centre", "lowest"))
    pairs = compared.select("node", F.explode(F.array("centre", "lowest")).alias("other")).where("node != other")
    return _pairs(pairs), compared.where("node != centre and node != lowest").select("bucket", "node")


def _unsettled(members: DataFrame, component: DataFrame) -> DataFrame:
    """``members`` (bucket, node) of buckets that hold several classes, with their ``component``;
    ``outside`` its bucket's largest class or not, and how many ``blocks`` those outside fill."""
    placed = members.join(component, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("total"))
    blocks = F.ceil((F.col("total") - F.col("largest.n")) / BLOCK).cast("int").alias("blocks")
    mixed = buckets.select("bucket", F.col("largest.component").alias("main"), blocks).where("blocks > 0")
    return placed.join(mixed, "bucket").select("bucket", "node", "component", (F.col("component") != F.col("main")).alias("outside"), "blocks")


def _shingle_sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, shingles) of the different ``nodes`` (node)."""
    different = texts.groupBy("node").agg(F.first("text").alias("text"))
    return saved(different.join(nodes.distinct(), "node", "left_semi").mapInArrow(_set_batches, "node long, shingles binary"))


def _links(pairs: DataFrame, sketched: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (u, v) whose texts are similar."""
    pairs = saved(_with_both(pairs, sketched, "sketch").mapInArrow(_agreeing(similarity - SLACK), "u long, v long"))
    if pairs.isEmpty():
        return pairs
    sets = _shingle_sets(pairs.select(F.col("u").alias("node")).union(pairs.select("v")), texts)
    return saved(_with_both(pairs, sets, "shingles").mapInArrow(_similar(similarity), "u long, v long"))


def _remaining_links(rest: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (u, v) that join classes of ``rest``, found by comparing blocks with whole buckets."""
    number = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    asking = rest.where("outside").select("bucket", number.alias("block"), F.lit(False).alias("late"), "node", "component")
    passing = rest.select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("late"), "node", "component")
    order = ["bucket", "block", "late"]
    compared = asking.unionByName(passing).join(_shingle_sets(rest.select("node"), texts), "node").select(*order, "node", "component", "shingles")
    ordered = compared.repartition("bucket", "block").sortWithinPartitions(*order)
    return saved(ordered.mapInArrow(_joining(similarity), "u long, v long"))


def _components(texts: DataFrame, similarity: float) -> DataFrame:
    """(node, component) of all ``texts`` (node, text) that have a near duplicate."""
    sketched = texts.mapInArrow(_sketch_batches, "node long, sketch binary").where("sketch is not null")
    sketched = saved(sketched.groupBy("node").agg(F.first("sketch").alias("sketch")))
    pairs, members = _candidates(sketched)
    component = star_components(_links(pairs, sketched, texts, similarity))
    rest = saved(_unsettled(members, component))
    if rest.isEmpty():
        return component
    links = _remaining_links(rest, texts, similarity)
    return star_components(component.select(F.col("node").alias("u"), F.col("component").alias("v")).union(links))


def _classes(docs: DataFrame, id_column: str, similarity: float) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``node``, ``component`` (one node of the class) and
    ``class_id``; the last two are null for null texts."""
    ids = docs.select(F.col(id_column).alias("id"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"))
    component = _components(docs.where("text is not null").select(F.xxhash64("text").alias("node"), "text"), similarity)
    first = ids.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"))
    grouped = first.join(component, "node").select("node", "component", "first_id")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("class_id")), "component").select("node", "component", "class_id")
    alone = F.col("component").isNull()
    classes = first.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.when(alone, F.col("first_id")).otherwise(F.col("class_id")).alias("class_id"))
    return ids.join(classes, "node", "left").select("id", "node", "component", "class_id")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (text, ``id_column``): id, ``node`` (hash of the text) and
    ``class_id``, the smallest id among its near duplicates."""
    name = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return _classes(docs, id_column, similarity).select(F.col("id").alias(id_column), "node", name.alias("class_id"))


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id."""
    key = [F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("__id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("__text")]
    classes = _classes(docs, id_column, similarity).where("node is not null")
    # Ids may be null or stand for several texts, so they do not tell classes apart.
    kept = classes.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("kept"))
    kept = kept.select(F.coalesce(F.col("kept.id").cast("string"), F.lit("")).alias("__id"), F.col("kept.node").alias("__text"))
    with_text = docs.where("text is not null").select("*", *key).join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"])
    return with_text.drop("__id", "__text").unionByName(docs.where("text is null"))
