"""Keeping the current sheet, and its team and status counts, up to date as cell edits stream in.

Each micro-batch of raw edits writes, for its own batch id:

* ``winners``: the batch's winning edit per cell, kept only where it beats the winner of
  earlier batches (latest ``edited_at``, ties to the larger ``edit_id``), so a late edit
  never overrides a newer one and a repeated edit changes nothing;
* ``edit_rejects``: edits naming an unknown column or a serial number no sheet row has;
* ``count_deltas``: for the rows whose team or status winner changed, -1 for the pair they
  left and +1 for the pair they joined.

The current sheet is the base sheet with the best winner of each cell applied, and the
current counts are the base counts plus every delta; both are read from those logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.operators.edits import apply_winning_edits, edit_rejects, winning_edits
from attendlens.schema import NO, SHEET_COLUMNS, STATUS, TEAM
from attendlens.sources.outputs import checkpoint_dir, hadoop_fs
from attendlens.streaming.batches import read_batches, write_batch

EDIT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType(), True),
        T.StructField("no", T.LongType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("new_value", T.StringType(), True),
        T.StructField("edited_at", T.TimestampType(), True),
        T.StructField("editor_email", T.StringType(), True),
    ]
)
WINNER_SCHEMA = T.StructType(
    [
        T.StructField("no", T.LongType(), True),
        T.StructField("column", T.StringType(), True),
        T.StructField("new_value", T.StringType(), True),
        T.StructField("edited_at", T.TimestampType(), True),
        T.StructField("edit_id", T.LongType(), True),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("edit_id", T.LongType(), True),
        T.StructField("no", T.LongType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField(TEAM, T.StringType(), True),
        T.StructField(STATUS, T.StringType(), True),
        T.StructField("Jumlah", T.LongType(), True),
    ]
)


def best_winners(winners: DataFrame) -> DataFrame:
    """One winner per cell out of winners logged by several batches."""
    best = winners.groupBy(NO, "column").agg(F.max(F.struct("edited_at", "edit_id", "new_value")).alias("w"))
    return best.select(NO, "column", "w.new_value", "w.edited_at", "w.edit_id")


def _pair_counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy(TEAM, STATUS).agg((F.count(F.lit(1)) * sign).alias("Jumlah"))


# Every this many batches the best winners so far are written as one snapshot, so a batch
# reads the latest snapshot plus the few batch logs after it instead of the whole history.
SNAPSHOT_EVERY = 10


def winners_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Best winner per cell over every batch numbered below ``batch_id``."""
    snapshot_id = ((batch_id - 1) // SNAPSHOT_EVERY) * SNAPSHOT_EVERY if batch_id > 0 else -1
    if snapshot_id >= SNAPSHOT_EVERY:
        base = read_batches(spark, state_dir, "winner_snapshots", WINNER_SCHEMA).where(
            F.col("batch") == F.lit(snapshot_id)
        )
        logs = read_batches(spark, state_dir, "winners", WINNER_SCHEMA, before=batch_id).where(
            F.col("batch") > F.lit(snapshot_id)
        )
        return best_winners(base.unionByName(logs).drop("batch"))
    return best_winners(read_batches(spark, state_dir, "winners", WINNER_SCHEMA, before=batch_id).drop("batch"))


def edits_batch(spark: SparkSession, state_dir: str, sheet: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of raw edits (idempotent for a given ``batch_id``)."""
    earlier = winners_before(spark, state_dir, batch_id)
    # The one scan of the sheet in this batch; all further steps need only these rows, and of them
    # only what is counted.
    checkpoint_dir(spark)
    named = sheet.select(NO, TEAM, STATUS).join(batch.select(NO).distinct(), NO, "left_semi").checkpoint()
    candidates = winning_edits(batch)
    prior = earlier.select(
        NO, "column", F.struct("edited_at", "edit_id", "new_value").alias("__prior")
    )
    improved = (
        candidates.join(prior, [NO, "column"], "left")
        .where(
            F.col("__prior").isNull()
            | (F.struct("edited_at", "edit_id", "new_value") > F.col("__prior"))
        )
        .select(NO, "column", "new_value", "edited_at", "edit_id")
    )
    write_batch(improved, state_dir, "winners", batch_id)
    write_batch(edit_rejects(named, batch), state_dir, "edit_rejects", batch_id)

    written = spark.read.schema(WINNER_SCHEMA).parquet(f"{state_dir.rstrip('/')}/winners/batch={batch_id}")
    moved = written.where(F.col("column").isin(TEAM, STATUS)).select(NO).distinct()
    touched = named.join(moved, NO, "left_semi")
    relevant = earlier.join(moved, NO, "left_semi")
    before_rows = apply_winning_edits(touched, relevant)
    after_rows = apply_winning_edits(touched, best_winners(relevant.unionByName(written)))
    deltas = (
        _pair_counts(after_rows, 1)
        .unionByName(_pair_counts(before_rows, -1))
        .groupBy(TEAM, STATUS)
        .agg(F.sum("Jumlah").alias("Jumlah"))
        .where(F.col("Jumlah") != 0)
    )
    write_batch(deltas, state_dir, "count_deltas", batch_id)
    if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
        # Snapshot covering batches 0..batch_id inclusive, written after the batch's own log.
        write_batch(best_winners(earlier.unionByName(written)), state_dir, "winner_snapshots", batch_id)


def write_base_counts(spark: SparkSession, state_dir: str, sheet: DataFrame) -> None:
    """Counts of the unedited sheet, the starting point of the count deltas."""
    path = f"{state_dir.rstrip('/')}/base_counts"
    fs, hpath = hadoop_fs(spark, path + "/_SUCCESS")
    if not fs.exists(hpath):
        _pair_counts(sheet, 1).write.mode("overwrite").parquet(path)


def start_edit_stream(
    spark: SparkSession,
    source_dir: str,
    sheet: DataFrame,
    state_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start merging edit files from ``source_dir`` into the state under ``state_dir``."""
    write_base_counts(spark, state_dir, sheet)
    reader = spark.readStream.schema(EDIT_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, batch_id: edits_batch(spark, state_dir, sheet, df, batch_id))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_sheet(spark: SparkSession, state_dir: str, sheet: DataFrame) -> DataFrame:
    """The base sheet with every edit merged so far."""
    winners = best_winners(read_batches(spark, state_dir, "winners", WINNER_SCHEMA).drop("batch"))
    # Reading every batch log is exact whatever the snapshots; snapshots only speed up batches.
    return apply_winning_edits(sheet, winners).select(*SHEET_COLUMNS)


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Team and status counts of the current sheet, with team totals."""
    base = spark.read.schema(COUNT_SCHEMA).parquet(f"{state_dir.rstrip('/')}/base_counts")
    deltas = read_batches(spark, state_dir, "count_deltas", COUNT_SCHEMA).drop("batch")
    summed = (
        base.unionByName(deltas)
        .groupBy(TEAM, STATUS)
        .agg(F.sum("Jumlah").alias("Jumlah"))
        .where(F.col("Jumlah") > 0)
    )
    return summed.withColumn("Total_Disposisi", F.sum("Jumlah").over(Window.partitionBy(TEAM)))
