"""Team and status counts kept up to date while sheet rows keep arriving.

A streaming aggregation counts rows per (team, status) in Spark's state store, in update
mode: each micro-batch emits the new running count of every pair it touched, and
``foreachBatch`` logs those per batch id.  The current count of a pair is the one from the
latest batch that touched it.  The state store and the checkpoint make a restart neither
lose nor double-count a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.schema import SHEET_SCHEMA, STATUS, TEAM
from attendlens.streaming.batches import read_batches, write_batch

COUNT_SCHEMA = T.StructType(
    [
        T.StructField(TEAM, T.StringType(), True),
        T.StructField(STATUS, T.StringType(), True),
        T.StructField("Jumlah", T.LongType(), True),
    ]
)


def start_count_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    reader = spark.readStream.schema(SHEET_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = reader.parquet(source_dir).groupBy(TEAM, STATUS).agg(F.count(F.lit(1)).alias("Jumlah"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, state_dir, "count_updates", batch_id))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest count per (team, status) with the team's total over all statuses."""
    updates = read_batches(spark, state_dir, "count_updates", COUNT_SCHEMA)
    latest = updates.groupBy(TEAM, STATUS).agg(F.max_by("Jumlah", "batch").alias("Jumlah"))
    return latest.withColumn("Total_Disposisi", F.sum("Jumlah").over(Window.partitionBy(TEAM)))
