"""Export sinks: small summaries written as one named CSV file for download."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from attendlens.sources.outputs import hadoop_fs


def write_single_csv(spark: SparkSession, df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` (a small, bounded summary) as one UTF-8 CSV file ``folder/file_name``.

    Header line first; fields holding a comma, quote or line break are quoted with inner
    quotes doubled; nothing is padded or trimmed; NULL is an empty field.  The single task
    this needs is only acceptable because the summary is small.
    """
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:8]}"
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(staging)
    )
    fs, staged = hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{file_name}"
    _, target_path = hadoop_fs(spark, target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the CSV to {target}")
    # A local checksummed file system moves its hidden checksum file along; it was written by
    # this call, so it goes, leaving the one file users download.
    _, sidecar = hadoop_fs(spark, f"{folder.rstrip('/')}/.{file_name}.crc")
    if fs.exists(sidecar):
        fs.delete(sidecar, False)
    fs.delete(staged, True)
    return target


def read_csv_back(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by :func:`write_single_csv` with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
