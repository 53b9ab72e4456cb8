"""Gap-free numbering of rows in a global order, without funnelling rows through one task.

A bare ``row_number().over(Window.orderBy(...))`` moves every row into a single partition.
Here the rows are range-partitioned and sorted by the order keys instead (a normal ``orderBy``,
which samples the keys so hot values spread over partitions as far as the keys allow), each
row is tagged with its partition and its place inside it, and the tagged rows are checkpointed
to the shared checkpoint folder so the tags survive a lost executor.  Only the per-partition
row counts, one small row per partition, are combined into offsets, and those offsets are
broadcast back: ``id = offset(partition) + place + 1``.  Ids run 1..N with no gap whatever
the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.sources.outputs import checkpoint_dir

_PART = "__part"
_PLACE = "__place"


def number_rows(df: DataFrame, order: Sequence[Column], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col`` (BIGINT, 1..N) numbering ``df`` in ``order``; rows tied on every key
    take consecutive numbers in any order."""
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_PLACE, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The partition index sits in the top bits of monotonically_increasing_id.
    place = F.col(_PLACE) - F.shiftleft(F.col(_PART).cast("long"), 33)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a single-partition window here is bounded by the partition count.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, F.col("__offset") + place + F.lit(1)
    )
    return numbered.drop(_PART, _PLACE, "__offset")


def number_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], seq_col: str = "seq"
) -> DataFrame:
    """Number rows 1..n inside each group, in ``order``, skew-safely.

    Rows are numbered globally by (group, order); each group's first global id comes from a
    map-side-combined ``min`` and is joined back on the group key.  A group holding a third
    of all rows is spread over many sorted partitions instead of landing in one window task.
    Adds ``seq_col`` and keeps the global id as ``__gid`` for lag-style self-joins.
    """
    keyed = number_rows(
        df, [F.col(g).asc_nulls_last() for g in group] + list(order), id_col="__gid"
    )
    firsts = keyed.groupBy(*group).agg(F.min("__gid").alias("__first"))
    joined = keyed.join(firsts, [keyed[g].eqNullSafe(firsts[g]) for g in group]).select(
        keyed["*"], firsts["__first"]
    )
    return joined.withColumn(seq_col, F.col("__gid") - F.col("__first") + F.lit(1)).drop("__first")
