"""Result tables that are replaced whole.

A table named ``name`` lives in ``<root>/<name>/``.  Each write goes to a fresh version folder
whose name sorts after every earlier one, and Spark's job commit marks it complete with
``_SUCCESS``.  Readers take the newest complete version, so a reader never sees a half-written
table and a rerun or restarted run simply produces a newer complete copy.

The root comes from the session: ``spark.attendlens.outputDir`` when set, else an
``attendlens-tables`` folder in the folder that ``spark.checkpoint.dir`` names, which on a cluster
is a shared, durable location.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.attendlens.outputDir"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and ``path`` as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the cluster names in ``spark.checkpoint.dir``."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        spark.sparkContext.setCheckpointDir(configured)
        found = spark.sparkContext.getCheckpointDir()
    return found


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark adds a folder of its own for each application; tables outlive the application.
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/attendlens-tables"


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the output root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_version(root: str, name: str) -> str:
    """Where the next version of table ``name`` goes."""
    return f"{root.rstrip('/')}/{name}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, root: str, name: str, rows_per_file: int = 0) -> str:
    """Write ``df`` as a new complete version of table ``name``; return the version path.

    ``rows_per_file`` bounds the rows of a file; 0 leaves it to Spark."""
    version = new_version(root, name)
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(version)
    return version


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Newest complete version of table ``name``, or None when none was committed."""
    fs, base = hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()), reverse=True
    )
    for candidate in names:
        if candidate.startswith("v-") and fs.exists(
            hadoop_fs(spark, f"{base.toString()}/{candidate}/_SUCCESS")[1]
        ):
            return f"{base.toString()}/{candidate}"
    return None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = latest_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of table {name} under {root}")
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` whole as the current version of ``name`` and return the written table."""
    return spark.read.parquet(write_table(df, root, name))
