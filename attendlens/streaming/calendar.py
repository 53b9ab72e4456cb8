"""The numbered meeting calendar, kept up to date while export files arrive.

Events are numbered by start time over all files, so a file that brings early meetings raises the
ids of all later ones.  They are filed by month, and a batch rewrites only the months it adds to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attendlens.operators.calendar import as_events, event_rows
from attendlens.schema import EVENT_COLUMNS, LINK, NO, TEAM
from attendlens.streaming.exports import EXPORT_SCHEMA, ingest_batch, loaded_rows
from attendlens.streaming.numbering import RANGE, add_rows, numbered_rows

KEY = ("file_id", "record")
#: Comes after every month.
NO_START = "none"
EVENT_SCHEMA = T.StructType(
    [T.StructField(NO, T.LongType()), T.StructField(TEAM, T.StringType()), T.StructField("title", T.StringType()), T.StructField(LINK, T.StringType())]
    + [T.StructField(name, T.TimestampNTZType()) for name in ("start_ts", "end_ts")]
    + [T.StructField("file_id", T.LongType()), T.StructField("record", T.IntegerType())]
)


def calendar_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Load one delivered batch of export files and file its events."""
    ingest_batch(spark, state_dir, batch, batch_id)
    month = F.coalesce(F.substring(F.col("start_ts").cast("string"), 1, 7), F.lit(NO_START))
    events = event_rows(loaded_rows(spark, state_dir, batch_id), KEY).withColumn(RANGE, month)
    order = [F.col(name).asc_nulls_last() for name in ("start_ts", NO, *KEY)]
    add_rows(spark, state_dir, events, order, batch_id)


def start_calendar_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None, processing_time: str = "1 second"
) -> StreamingQuery:
    """Follow the export files in ``source_dir``; state and events live in ``state_dir``."""
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(lambda df, batch_id: calendar_batch(spark, state_dir, df, batch_id))
    return writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint").trigger(processingTime=processing_time).start()


def current_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every event so far, known by its file and record, under its current id."""
    numbered = numbered_rows(spark, state_dir, EVENT_SCHEMA, id_col="event_no")
    return as_events(numbered, KEY).select(*KEY, *EVENT_COLUMNS)
