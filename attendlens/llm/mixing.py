"""Mixing sources to target weights, with DataFrame operations only.

Sizes are words.  Each source gets a target: its share by weight of all words, but at most
``MAX_REPEATS`` times what it has; what the cap cuts off is shared out again by weight.  A
source's documents are dealt into blocks of about ``block_words`` by a hash, which permutes them.
The mix takes whole passes over a source's blocks, then as many more blocks as its target still
needs, and of the last block the documents with the lowest hashes.

The taken blocks then go to output shards.  A shard should be a random draw of all taken
blocks, with exact numbers: a multivariate hypergeometric draw.  Instead of sorting all blocks,
a tree splits the sources' block quotas: each node halves its shards, and each half draws its
blocks source by source without replacement.  At the leaves every shard has an exact quota of
each source and draws the next blocks of that source's permuted order, so no two shards share a
block.  Inside a shard, rows are shuffled by a hash.

Only sums by source and by block are ever gathered, so a source with a third of all rows is
spread over many tasks.  Every choice is a hash of ``seed`` and the row: reruns agree.

Defined results for odd rows: a null text has size 0 and, like every text without words, is
taken as often as its block; null is a source of its own, after all others; documents that are
repeated are taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.llm.frames import saved

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
SHARD_BLOCKS, SHARD_SLICES = 64, 8
#: Columns that the mix adds to documents or needs on the way.
ADDED = ("size", "draw", "source_size", "target", "block", "shards")


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source_size`` and ``target`` of each source of ``sizes`` (source, size).

    Sources weigh 1, 2, 3, repeating, in code point order.  A source is capped if its cap is
    below its share of what the sources with a lower cap per weight leave over.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = totals.withColumn("weight", (place - 1) % 3 + 1)
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * MAX_REPEATS
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = weighed.withColumn("level", left_words / left_weight)
    cap = F.col("source_size") * MAX_REPEATS
    capped = level.withColumn("capped", F.col("level") * F.col("weight") >= cap)
    # The first source that is not capped sets the words per weight for itself and all after it.
    shared = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("capped"), cap).otherwise(shared * F.col("weight")).cast("double")
    return capped.select("source", "source_size", target.alias("target"))


def _join(left: DataFrame, right: DataFrame, *more: str, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null, and on the columns ``more``; keep one copy of them."""
    keys = ("source", *more)
    renamed = right.select([F.col(c).alias(f"__{c}") if c in keys else F.col(c) for c in right.columns])
    same = reduce(Column.__and__, [F.col(c) == F.col(f"__{c}") for c in more], F.col("source").eqNullSafe(F.col("__source")))
    return left.join(renamed, same, how).drop(*(f"__{c}" for c in keys))


def block_plan(sizes: DataFrame) -> DataFrame:
    """How often the mix takes each block of ``sizes`` (source, source_size, target, block,
    draw, size).

    ``place`` is the block's place among the source's ``blocks``; ``times`` is how often it is
    taken, the last time perhaps in part: only documents up to the hash ``limit``, if not null.
    """
    blocks = sizes.groupBy("source", "source_size", "target", "block").agg(F.sum("size").alias("words"))
    order = Window.partitionBy("source").orderBy("block")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    numbered = blocks.withColumns(
        {
            "place": F.row_number().over(order) - 1,
            "blocks": F.count(F.lit(1)).over(Window.partitionBy("source")),
            "through": F.sum("words").over(order),
            "passes": passes,
        }
    )
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    plan = numbered.withColumn("wanted", rest - F.col("through") + F.col("words")).select(
        "source", "block", "place", "blocks", "wanted",
        ((F.col("wanted") > 0) & (F.col("wanted") < F.col("words"))).alias("cut"),
        (F.col("passes") + (F.col("through") <= rest).cast("int")).alias("whole"),
    )
    # At most one block of a source is cut; its documents are summed up in hash order.
    cut = plan.where("cut").select("source", "block", "wanted")
    inside = _join(sizes, cut, "block").groupBy("source", "block", "draw").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    reached = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw"))
    within = inside.withColumn("middle", reached - F.col("size") / 2).where("middle <= wanted")
    limits = within.groupBy("source", "block").agg(F.max("draw").alias("limit"))
    return _join(plan, limits, "block", how="left").select(
        "source", "block", "place", "blocks", "limit", (F.col("whole") + F.col("limit").isNotNull().cast("int")).cast("long").alias("times")
    )


def _split(nodes: DataFrame, seed: int) -> DataFrame:
    """Halve the shards of every node; the left half draws its blocks without replacement.

    Block after block, the chance to be drawn is the room left over the blocks left, which
    makes the numbers by source a multivariate hypergeometric draw.
    """
    empty = F.array().cast("array<bigint>")
    whole = F.aggregate("quotas", F.lit(0).cast("long"), lambda total, quota: total + quota["n"])
    half = F.floor(F.col("shards") / 2)
    room = F.floor(F.col("pool") * half / F.col("shards"))

    def draw_source(state: Column, quota: Column) -> Column:
        def draw_block(inner: Column, number: Column) -> Column:
            chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("first_shard"), F.col("shards"), inner["pool"], number), 11) / F.lit(float(1 << 53))
            hit = (chance * inner["pool"] < inner["room"]).cast("long")
            return F.struct((inner["pool"] - 1).alias("pool"), (inner["room"] - hit).alias("room"), (inner["got"] + hit).alias("got"))

        start = F.struct(state["pool"].alias("pool"), state["room"].alias("room"), F.lit(0).cast("long").alias("got"))
        drawn = F.aggregate(F.sequence(F.lit(1).cast("long"), quota["n"]), start, draw_block)
        return F.struct(drawn["pool"].alias("pool"), drawn["room"].alias("room"), F.concat(state["left"], F.array(drawn["got"])).alias("left"))

    start = F.struct(F.col("pool"), room.cast("long").alias("room"), empty.alias("left"))
    halved = nodes.where("shards > 1").withColumn("pool", whole).withColumn("left", F.aggregate("quotas", start, draw_source)["left"])

    def part(first: Column, shards: Column, number) -> Column:
        quotas = F.zip_with("quotas", "left", lambda quota, left: F.struct(quota["source"].alias("source"), number(quota["n"], left).alias("n")))
        return F.struct(first.alias("first_shard"), shards.alias("shards"), F.filter(quotas, lambda quota: quota["n"] > 0).alias("quotas"))

    left = part(F.col("first_shard"), half, lambda n, left: left)
    right = part(F.col("first_shard") + half, F.col("shards") - half, lambda n, left: n - left)
    return halved.select(F.inline(F.array(left, right))).union(nodes.where("shards <= 1"))


def shard_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Deal the taken blocks of ``quotas`` (source, n) to shards of ``SHARD_BLOCKS`` blocks:
    source, ``turn`` in the source's order of taken blocks, shard."""
    root = quotas.where("n > 0").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("quotas"), F.sum("n").alias("taken"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("taken") / SHARD_BLOCKS))
    nodes = saved(root.where("taken > 0").select(F.lit(0).cast("long").alias("first_shard"), shards.alias("shards"), "quotas"))
    for row in nodes.select("shards").collect():
        for _ in range((row["shards"] - 1).bit_length()):
            nodes = _split(nodes, seed)
            nodes = saved(nodes.repartition("first_shard"))
    dealt = nodes.select(F.col("first_shard").alias("shard"), F.inline("quotas"))
    through = F.sum("n").over(Window.partitionBy("source").orderBy("shard"))
    return dealt.withColumn("through", through).select("source", "shard", F.explode(F.sequence(F.col("through") - F.col("n"), F.col("through") - 1)).alias("turn"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", block_words: int = 1_000_000, seed: int = 0) -> DataFrame:
    """Add to ``docs`` (text, source, ``id_column``): ``size`` in words, ``source_size`` and
    ``target`` of its source, and ``shards``, the shard of each copy that the mix takes."""
    docs = docs.drop(*ADDED).withColumns({"size": word_count("text"), "draw": F.xxhash64(F.lit(seed), id_column, "text")})
    sizes = saved(docs.select("source", "draw", "size"))
    targets = saved(source_targets(sizes))
    number = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))

    def with_block(rows: DataFrame) -> DataFrame:
        return _join(rows, targets).withColumn("block", F.pmod("draw", number))

    plan = saved(block_plan(with_block(sizes)))
    turns = plan.where("times > 0").withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
    turns = turns.select(
        "source", "block", "time", ((F.col("time") - 1) * F.col("blocks") + F.col("place")).alias("turn"),
        F.when(F.col("time") == F.col("times"), F.col("limit")).alias("limit"),
    )
    shards = shard_blocks(plan.groupBy("source").agg(F.sum("times").alias("n")), seed)
    copies = _join(turns, shards, "turn").select("source", "block", F.struct("time", "shard", "limit").alias("copy"))
    blocks = copies.groupBy("source", "block").agg(F.array_sort(F.collect_list("copy")).alias("copies"))
    found = _join(with_block(docs), blocks, "block", how="left")
    taken = F.filter(F.coalesce("copies", F.array()), lambda copy: copy["limit"].isNull() | (F.col("draw") <= copy["limit"]))
    return found.withColumn("shards", F.transform(taken, lambda copy: copy["shard"])).drop("copies", "draw", "block")


def mixed_rows(docs: DataFrame, id_column: str = "doc_id", block_words: int = 1_000_000, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` once for each copy taken.  Columns are those of ``docs``.

    Each shard lies in ``SHARD_SLICES`` partitions, dealt and shuffled by a hash, so no task needs
    room for a whole shard."""
    # Columns of the input that are named like the mix's own wait under another name.
    renamed = {name: f"__{name}" for name in docs.columns if name in (*ADDED, "shard")}
    mixed = mix_sources(docs.withColumnsRenamed(renamed), id_column, block_words, seed).withColumn("shard", F.explode("shards"))
    shuffled = F.xxhash64(F.lit(seed + 1), id_column, "text")
    slices = mixed.repartition("shard", F.pmod(shuffled, F.lit(SHARD_SLICES)))
    return slices.sortWithinPartitions("shard", shuffled).select([F.col(renamed.get(name, name)).alias(name) for name in docs.columns])
