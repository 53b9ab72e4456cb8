"""The trie of shared conversation openings, built over sorted ranges of conversations.

Every distinct sequence of first turns is a node; the conversations that start with it are its
members.  A conversation becomes a path: 16 bytes for each turn, the digest of its role and text.
Paths are sorted into ranges, one a partition, in which the members of a node follow one another.
One pass over a range, holding only the nodes that are open, finishes every node that lies inside.

The remaining nodes hold members in several ranges.  They are the prefixes that the last path of a
range shares with the first one of the next: a small trie, the *skeleton*, which every task gets.
For these nodes a range returns partial sums, and one aggregation adds them up.  Each node is
counted where its first member lies, so nothing is counted twice.  A conversation that very many
copies repeat is thus split over ranges like any other rows.

The skeleton has at most as many nodes as the longest conversation has turns, for each range.
A range must fit one task: a node inside it may have as many children as the range has rows, and
they wait for the smallest id of the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import bound_batches, saved

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 16
#: Characters of joined ids that travel in one row, and rows that leave a task at a time.
JOINED_CHARS, ROWS_OUT = 1 << 16, 10_000
NO_ENDS = hashlib.sha256().hexdigest()

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_RANGE_SCHEMA = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, place long"
)
_RANGE_TYPES = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64())]
    + [(name, pa.int64()) for name in _COUNTS]
    + [("ends_sha256", pa.string()), ("ends", pa.string()), ("place", pa.int64())]
)


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two paths share; -1 if one of them is missing."""
    if one is None or other is None:
        return -1
    size = min(len(one), len(other))
    if one[:size] == other[:size]:
        return size // TURN_BYTES
    differs = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return int(differs.argmax()) // TURN_BYTES


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[: depth * TURN_BYTES], digest_size=16).digest()


class _Node:
    """An open node: what its members in this range have shown so far."""

    __slots__ = ("depth", "words", "first_row", "begun", "spread", "least", "inner", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, depth: int, words: int, first_row: int, begun: bool, spread: bool):
        self.depth, self.words, self.first_row = depth, words, first_row
        self.begun = begun  # The first member of all lies in this range.
        self.spread = spread  # A skeleton node: other ranges have members, too.
        self.least: int | None = None
        self.inner = False
        self.children = self.leaves = self.saved = 0
        self.ends = None
        self.waiting: list[tuple] = []


class _Range:
    """One pass over the sorted paths of a range.  ``rows`` fills with what is finished."""

    def __init__(self, shard: int, before: bytes | None, after: bytes | None):
        self.shard, self.before, self.after = shard, before, after
        self.path: bytes | None = None
        self.open: list[_Node] = []
        self.rows: list[tuple] = []
        self.row = 0
        self.joined: list[str] = []
        self.joined_chars = 0

    def add(self, conv_id: int | None, path: bytes, words: Sequence[int]) -> None:
        if path != self.path:
            self._send_ends()
            kept = shared_turns(self.path, path)
            while len(self.open) > kept + 1:
                self._close(ended=True)
            begun_before = shared_turns(self.before, path) if self.path is None else -1
            spread = max(shared_turns(self.before, path), shared_turns(self.after, path))
            for depth in range(kept + 1, len(path) // TURN_BYTES + 1):
                begun = depth > begun_before
                if self.open:
                    self.open[-1].inner = True
                    self.open[-1].children += begun
                self.open.append(_Node(depth, words[depth - 1] if depth else 0, self.row, begun, depth <= spread))
            self.path = path
        self.row += 1
        if conv_id is not None:
            self._end(self.open[-1], conv_id)

    def _end(self, node: _Node, conv_id: int) -> None:
        if node.least is None or conv_id < node.least:
            node.least = conv_id
        if node.spread:
            self.joined.append(str(conv_id))
            self.joined_chars += len(self.joined[-1]) + 1
            if self.joined_chars >= JOINED_CHARS:
                self._send_ends()
        elif node.ends is None:
            node.ends = hashlib.sha256(str(conv_id).encode())
        else:
            node.ends.update(b",%d" % conv_id)

    def _send_ends(self) -> None:
        """Hand over the joined ids that end at the current path, if it is a skeleton node."""
        if self.joined:
            place = (self.shard << 40) + self.row
            self.rows.append((_key(self.path, len(self.path) // TURN_BYTES), *[None] * 9, ",".join(self.joined), place))
            self.joined, self.joined_chars = [], 0

    def _close(self, ended: bool) -> None:
        """Finish the deepest open node; ``ended``: no later range has members of it."""
        node = self.open.pop()
        members = self.row - node.first_row
        node.saved += (members - node.begun) * node.words
        node.leaves += ended and not node.inner
        counts = (members, node.children, node.leaves, node.saved)
        parent = self.open[-1] if self.open else None
        parent_key = _key(self.path, parent.depth) if parent and parent.spread else None
        if node.spread:
            self.rows.append((_key(self.path, node.depth), parent_key, node.least, node.depth, None, *counts, None, None, None))
        else:
            ends = node.ends.hexdigest() if node.ends else NO_ENDS
            self.rows.extend((None, None, *child[:2], node.least, *child[2:], None, None) for child in node.waiting)
            row = (node.least, node.depth, *counts, ends)
            if parent and not parent.spread:
                parent.waiting.append(row)
            else:
                self.rows.append((None, parent_key, *row[:2], None, *row[2:], None, None))
        if parent:
            parent.saved += node.saved
            parent.leaves += node.leaves
            if node.least is not None and (parent.least is None or node.least < parent.least):
                parent.least = node.least

    def finish(self) -> None:
        self._send_ends()
        later = shared_turns(self.after, self.path)
        while self.open:
            self._close(ended=self.open[-1].depth > later)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _RANGE_TYPES]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RANGE_TYPES)], schema=_RANGE_TYPES)


def _scan_ranges(skeleton: dict[int, tuple[bytes | None, bytes | None]]):
    """Turn sorted (shard, conv_id, path, words) into finished nodes, partial skeleton nodes and
    joined ids of conversations that end in a skeleton node."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: _Range | None = None
        for batch in batches:
            shards, ids, paths, words = (batch.column(k).to_pylist() for k in ("shard", "conv_id", "path", "words"))
            for shard, conv_id, path, counts in zip(shards, ids, paths, words):
                if current is None or current.shard != shard:
                    if current:
                        current.finish()
                        yield _to_batch(current.rows)
                    current = _Range(shard, *skeleton[shard])
                current.add(conv_id, path, counts)
                if len(current.rows) >= ROWS_OUT:
                    yield _to_batch(current.rows)
                    current.rows = []
        if current:
            current.finish()
            yield _to_batch(current.rows)

    return run


def _skeleton(ranges: DataFrame) -> dict[int, tuple[bytes | None, bytes | None]]:
    """For each range, the path it shares with the range before and with the one after."""
    borders = sorted(ranges.groupBy("shard").agg(F.min("path"), F.max("path")).collect())
    shared = [bytes(a[2])[: shared_turns(bytes(a[2]), bytes(b[1])) * TURN_BYTES] for a, b in zip(borders, borders[1:])]
    return {row[0]: (before, after) for row, before, after in zip(borders, [None, *shared], [*shared, None])}


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its joined ids, which arrive in order."""
    key, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for next_key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if next_key == key:
                digest.update(b"," + ends.encode())
                continue
            if key is not None:
                yield done()
            key, digest = next_key, hashlib.sha256(ends.encode())
    if key is not None:
        yield done()


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``conversations`` (conv_id, ``turns``: array of
    structs with role and text).

    ``conv_id`` is the node's smallest member and ``depth`` its number of turns; the two name it.
    ``parent_conv_id`` names the parent, at depth - 1 (root: null).  ``n_convs`` counts members,
    ``n_children`` children, ``n_leaves`` the childless nodes of the subtree, the node included.
    ``saved_tokens`` is what training saves by reading shared turns once: over the subtree, words
    of a node's last turn times its members less one.  ``ends_sha256`` is the SHA-256 of the ids of
    conversations that end in the node, ascending and joined by commas.

    Odd rows: a null role or text counts as empty; a null or empty ``turns`` is a conversation
    that ends in the root; a null ``conv_id`` counts as a member but is no id; repeated ids are
    members of their own; an empty table has no nodes.
    """
    bound_batches(conversations.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    words = F.transform("turns", lambda t: F.regexp_count(text(t), F.lit(WORD)))
    paths = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.coalesce(F.array_join(digests, ""), F.lit(""))).alias("path"),
        F.coalesce(words, F.array().cast("array<int>")).alias("words"),
    )
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    ranges = saved(ranges.withColumn("shard", F.spark_partition_id()))
    found = saved(ranges.mapInArrow(_scan_ranges(_skeleton(ranges)), _RANGE_SCHEMA))

    partial = found.where("key is not null and ends is null")
    totals = partial.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
    ends = found.where("ends is not null").select("key", "place", "ends")
    hashes = ends.repartition("key").sortWithinPartitions("key", "place").mapInArrow(_hash_ends, "key binary, ends_sha256 string")
    spread = saved(totals.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    # The skeleton is small by its construction, while its nodes may have very many children.
    parents = F.broadcast(spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("spread_parent")))
    nodes = found.where("key is null").drop("key", "ends", "place").unionByName(spread.drop("key"), allowMissingColumns=True)
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "spread_parent").alias("parent_conv_id"), *_COUNTS, "ends_sha256"
    )
