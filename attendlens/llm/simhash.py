"""Near-duplicate components of documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits; a bit is 1 if it is 1 in over half the hashes of the text's shingles, runs
of three words.  Texts are linked if their fingerprints differ in ``RADIUS`` bits at most.

Links are found with bit masks that leave no pair out (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016).  Every bit gets a vector of radius + 1 binary digits, and every non-zero
vector of that length gives a mask: the bits whose vectors have an odd number of ones in common with
it.  At most ``radius`` vectors never span the whole space, so some mask leaves out all bits in which
a linked pair differs, and the pair agrees on that mask: it shares a bucket.

Exact copies, and texts with equal fingerprints, are one node from the start.  Members of a small
bucket are compared with each other.  A large bucket gets masks of its own, over only those bits in
which its members differ, which fixes about half of them; so buckets shrink until they are small or
differ in no more bits than a link allows, and then they are linked without comparing.  Work grows
with the number of nodes, not with the square of a bucket, and every link is kept or implied.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.llm.frames import bound_batches, saved
from attendlens.llm.wordarrays import text_slices
from attendlens.operators.graph import star_components

BITS, RADIUS = 64, 3
SHINGLE_WORDS, HASH_SEED = 3, 42
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16
#: Largest bucket whose members are compared with each other.
COMPARED = 64
#: A fingerprint that more than this part of all rows share is joined apart from the others.
HOT_PART = 1000


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, COUNTED):
        stop = min(start + COUNTED, total)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        found = np.fromiter(map(fingerprint, part.column("text").to_pylist()), np.uint64, part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], ["id", "node"])


def covering_masks(bits: int, radius: int = RADIUS) -> list[int]:
    """Masks over the 1-bits of ``bits``, more than ``radius`` in number, such that any ``radius`` of
    them are all left out by some mask.  No mask is empty."""
    width = radius + 1
    # Unit vectors first: with all of them in use, every mask has a bit.
    vectors = sorted(range(1, 1 << width), key=lambda v: (v.bit_count() > 1, v))
    places = [k for k in range(BITS) if bits >> k & 1]
    given = [(1 << k, vectors[n % len(vectors)]) for n, k in enumerate(places)]
    return [sum(bit for bit, vector in given if (vector & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _buckets(members: DataFrame, masks: str) -> DataFrame:
    """(bucket, node): each member under each of its ``masks``, within the ``bucket`` it is in."""
    each = members.select("bucket", "node", F.explode(masks).alias("mask"))
    return each.select(F.xxhash64("bucket", "mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"), "node")


def fingerprint_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (u, v) between different fingerprints ``nodes`` (node) that connect all those which
    differ in ``radius`` bits or fewer, directly or through others."""

    @F.pandas_udf("array<long>")
    def masks_over(bits: pd.Series) -> pd.Series:
        return bits.map(lambda b: [_signed(m) for m in covering_masks(b & (1 << BITS) - 1, radius)])

    everywhere = F.array(*[F.lit(_signed(m)).cast("long") for m in covering_masks((1 << BITS) - 1, radius)])
    members = _buckets(nodes.select(F.lit(0).alias("bucket"), "node", everywhere.alias("masks")), "masks")
    links = []
    while True:
        members = saved(members.distinct())
        varying = F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying")
        buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lowest"), varying).where("n > 1")
        placed = saved(members.join(buckets, "bucket"))
        differ = F.bit_count("varying")

        small = placed.where((F.col("n") <= COMPARED) & (differ > radius)).groupBy("bucket").agg(F.collect_list("node").alias("others"))
        near = F.filter("others", lambda v: (v < F.col("u")) & (F.bit_count(v.bitwiseXOR(F.col("u"))) <= radius))
        compared = small.select(F.explode("others").alias("u"), "others").select("u", F.explode(near).alias("v"))
        alike = placed.where((differ <= radius) & (F.col("node") != F.col("lowest"))).select(F.col("node").alias("u"), F.col("lowest").alias("v"))
        links.append(saved(compared.union(alike).distinct()))

        large = placed.where((F.col("n") > COMPARED) & (differ > radius))
        if large.isEmpty():
            return reduce(DataFrame.union, links)
        split = large.select("bucket", "varying").distinct().select("bucket", masks_over("varying").alias("masks"))
        members = _buckets(large.select("bucket", "node").join(split, "bucket"), "masks")


def simhash_components(docs: DataFrame, id_column: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (text, ``id_column``): id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id that links lead to, its own included.

    Words are parted by ASCII white space and compared with A-Z in lower case; a text of under three
    words is one shingle.  Odd rows: null texts and texts without words have fingerprint zero, which
    is linked like any other; repeated rows share a component; null ids name no component unless all
    of its ids are null; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    found = docs.select(F.col(id_column).alias("id"), "text").mapInArrow(_fingerprint_batches, f"id {docs.schema[id_column].dataType.simpleString()}, node long")
    found = saved(found)
    nodes = saved(found.groupBy("node").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows")))
    component = star_components(fingerprint_links(nodes.select("node"), radius))
    placed = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(placed.join(smallest, "component").select("node", "component_id", "rows"))
    # Fewer than HOT_PART fingerprints can be this common, so they fit a broadcast; no task gets
    # all rows of one of them.
    hot = F.broadcast(named.where(F.col("rows") * HOT_PART > F.lit(found.count())).drop("rows"))
    rows = found.join(hot, "node").unionByName(found.join(hot, "node", "left_anti").join(named.drop("rows"), "node"))
    return rows.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"), "component_id")
