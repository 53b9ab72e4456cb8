"""Helpers for running Arrow functions over DataFrames and for saving intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from attendlens.llm.wordarrays import text_slices
from attendlens.sources.outputs import checkpoint_dir

#: Bytes that Spark hands to a Python worker at a time.  Each core holds a batch both in the
#: executor and in its worker, besides the one being read.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session pass at most ``BATCH_BYTES`` at a time to Python, unless it has a bound
    of its own.  Spark reads the setting when a job starts, so it stays in place."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def bare(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that scans read nothing else."""
    return docs.select(*columns)


def append_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    columns: dict[str, str],
    text: str = "text",
) -> DataFrame:
    """``docs`` with the columns that ``compute`` returns for each slice of rows.

    ``columns`` maps their names to Spark types.  An input column of the same name is replaced.
    """
    bound_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in columns]
    schema = T.StructType(kept + [T.StructField(k, T._parse_datatype_string(v)) for k, v in columns.items()])
    names = [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            found = compute(part)
            yield pa.RecordBatch.from_arrays([part.column(k) for k in names] + [found[k] for k in columns], names + list(columns))

    return docs.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither compute
    it again nor depend on the executors that made it."""
    checkpoint_dir(df.sparkSession)
    bound_batches(df.sparkSession)
    return df.checkpoint()
