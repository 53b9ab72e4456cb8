"""Numbers 1..N in a global order over rows that keep arriving.

Rows are filed by range, such as the month they fall in, and numbered inside their range.  A small
table holds how many rows each range has, so a row's number is the rows of all earlier ranges plus
its place.  A batch of new rows therefore rewrites only the ranges that it adds to; all later rows
move because the sizes before them change, not because they are sorted again.

Every batch writes folders of its own and reads those of earlier batches only, so a batch that runs
again after a stop replaces its own work and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendlens.operators.numbering import number_within_groups
from attendlens.streaming.batches import read_batches, write_batch

#: Text that names a row's range; ranges follow one another in code-point order.
RANGE = "range"
_ROWS, _SIZES = "ranges", "range_sizes"
_SIZE_SCHEMA = T.StructType([T.StructField(RANGE, T.StringType()), T.StructField("version", T.LongType()), T.StructField("rows", T.LongType())])


def _sizes(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """Rows of each range, and the batch that wrote it last."""
    log = read_batches(spark, root, _SIZES, _SIZE_SCHEMA, before)
    newest = log.agg(F.max("batch")).first()[0]
    return log.where(F.col("batch") == F.lit(newest)).drop("batch")


def _stored(spark: SparkSession, root: str, schema: T.StructType, sizes: DataFrame, before: int | None = None) -> DataFrame:
    """The current rows of the ranges in ``sizes``, with its other columns."""
    kept = [f for f in schema.fields if f.name not in (RANGE, "place")]
    full = T.StructType([*kept, T.StructField("place", T.LongType()), T.StructField(RANGE, T.StringType())])
    # There is one size for each range, so the join reads only the folders it names.
    wanted = F.broadcast(sizes.withColumnRenamed("version", "batch"))
    return read_batches(spark, root, _ROWS, full, before).join(wanted, [RANGE, "batch"]).drop("batch")


def add_rows(spark: SparkSession, root: str, rows: DataFrame, order: Sequence[Column], batch_id: int) -> None:
    """File ``rows``, which have a ``range``, among those of earlier batches under ``root``."""
    sizes = _sizes(spark, root, before=batch_id)
    touched = rows.select(RANGE).distinct()
    earlier = _stored(spark, root, rows.schema, sizes.join(touched, RANGE, "left_semi"), before=batch_id)
    merged = number_within_groups(rows.unionByName(earlier.select(rows.columns)), [RANGE], order, "place").drop("__gid")
    path = f"{root.rstrip('/')}/{_ROWS}/batch={batch_id}"
    merged.write.mode("overwrite").partitionBy(RANGE).parquet(path)
    counted = merged.groupBy(RANGE).agg(F.lit(batch_id).cast("long").alias("version"), F.count(F.lit(1)).alias("rows"))
    write_batch(counted.unionByName(sizes.join(touched, RANGE, "left_anti")), root, _SIZES, batch_id)


def numbered_rows(spark: SparkSession, root: str, schema: T.StructType, id_col: str = "row_id") -> DataFrame:
    """All rows filed under ``root``, of the given ``schema``, with their current number."""
    before = F.sum("rows").over(Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1))
    offsets = _sizes(spark, root).withColumn("before", F.coalesce(before, F.lit(0))).drop("rows")
    found = _stored(spark, root, schema, offsets)
    return found.withColumn(id_col, F.col("before") + F.col("place")).drop("before", "place")
