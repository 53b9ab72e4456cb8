"""Data-quality operators: copies of rows, reused keys, per-row problem flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.schema import SHEET_COLUMNS


def copy_groups(rows: DataFrame, columns: Sequence[str] = SHEET_COLUMNS) -> DataFrame:
    """One row per distinct content of ``columns`` with ``copies``, its number of rows.

    Grouping treats NULL as equal to NULL and compares text byte for byte.  The partial
    aggregate collapses copies map-side, so even a group holding a third of all rows costs
    one row per map task in the shuffle.
    """
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def content_digest(columns: Sequence[str] = SHEET_COLUMNS):
    """SHA-256 of a row's content in a fixed JSON encoding (NULL kept apart from text).

    Equal digests mean equal content for every practical purpose, so copies can be found by
    shuffling 32-byte digests instead of whole rows.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def flag_repeated(rows: DataFrame, columns: Sequence[str] = SHEET_COLUMNS, flag: str = "repeated") -> DataFrame:
    """Add ``flag``: true when another row has the same content in every column.

    Copy counts come from a map-side-combined count per content digest (not a window over
    the content, which would put a large copy group in one task), and only digests seen more
    than once are joined back; a hot digest is one row on the small side of that join.
    """
    keyed = rows.withColumn("__digest", content_digest(columns))
    repeated = (
        keyed.groupBy("__digest")
        .agg(F.count(F.lit(1)).alias("__copies"))
        .where(F.col("__copies") > 1)
        .select("__digest", F.lit(True).alias("__repeated"))
    )
    joined = keyed.join(repeated, "__digest", "left")
    return joined.select(*rows.columns, F.coalesce(F.col("__repeated"), F.lit(False)).alias(flag))
