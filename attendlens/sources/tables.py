"""Table scans with fixed schemas.

Every table is read from ``<tables_dir>/<name>.parquet``.  The sheet is always read with its
fixed 17-column schema, so no inference pass runs and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions.text import strip_spaces
from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA

SHEET_TABLE = "disposition_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any companion table (cell_edits, sheet_exports, selection_requests, ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stamp(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A digest of the table's files: their paths, sizes and times.  It changes with the table, so
    what is stored under it was made from the table as it is now."""
    file = [F.col(f"_metadata.file_{part}") for part in ("path", "size", "modification_time")]
    files = read_table(spark, tables_dir, name).select(F.xxhash64(*file).alias("file")).distinct()
    return files.agg(F.hex(F.coalesce(F.bit_xor("file"), F.lit(0)))).first()[0].lower()


def read_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disposition sheet with its fixed schema, one row per assignment."""
    return spark.read.schema(SHEET_SCHEMA).parquet(table_path(tables_dir, SHEET_TABLE))


def bind_columns_by_position(df: DataFrame) -> DataFrame:
    """Give a 17-column frame the canonical sheet names, whatever its header said.

    Raises ``ValueError`` for any other width.
    """
    if len(df.columns) != len(SHEET_COLUMNS):
        raise ValueError(
            f"a sheet has {len(SHEET_COLUMNS)} columns, this one has {len(df.columns)}"
        )
    return df.toDF(*SHEET_COLUMNS)


def read_sheet_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read sheet exports saved as CSV files with a header row.

    Columns bind by position to the fixed schema; nothing is inferred.  Quoted cells may hold
    commas, doubled quotes and line breaks.  A record with the wrong number of fields fails
    the read.  Cells are trimmed, and empty cells and ``NA`` become NULL.  ``multiLine``
    makes each file one split, so land many files in parallel and keep the result as Parquet.
    """
    raw_schema = "`no` STRING, " + ", ".join(f"`{c}` STRING" for c in SHEET_COLUMNS[1:])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(paths)
    )
    cleaned = [
        F.when(~strip_spaces(F.col(c)).isin("", "NA"), strip_spaces(F.col(c))).alias(c)
        for c in SHEET_COLUMNS
    ]
    typed = raw.select(*cleaned)
    return typed.withColumn("no", F.col("no").cast("bigint")).select(*SHEET_COLUMNS)
