"""Attendance summaries: counts per key and status, totals, shares and the cross-tab.

Counts aggregate before any window: the partial aggregate runs map-side, so a team or person
holding a large share of the rows never concentrates raw rows in one task, and the windows
that follow only see one row per (key, status).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.schema import (
    HADIR,
    NO,
    STATUS,
    STATUS_LEGEND,
    TANPA_KETERANGAN,
    TEAM,
    TIDAK_HADIR,
)


def status_counts(rows: DataFrame, key: str) -> DataFrame:
    """``(key, status, Jumlah)``: rows per observed pair; NULL and stray statuses are groups."""
    return rows.groupBy(key, STATUS).agg(F.count(F.lit(1)).alias("Jumlah"))


def with_key_total(counts: DataFrame, key: str, total_name: str) -> DataFrame:
    """Attach the key's total over all statuses to each count row."""
    return counts.withColumn(total_name, F.sum("Jumlah").over(Window.partitionBy(key)))


def with_share(counts: DataFrame) -> DataFrame:
    """``Persentase = Jumlah / Total * 100``, unrounded, in that order of operations."""
    return counts.withColumn("Persentase", F.col("Jumlah") / F.col("Total") * F.lit(100))


def counts_with_totals(rows: DataFrame, key: str) -> DataFrame:
    """``(key, status, Jumlah, Total_Disposisi)`` in chart order."""
    counted = with_key_total(status_counts(rows, key), key, "Total_Disposisi")
    return counted.orderBy(
        F.col("Total_Disposisi").asc(), F.col(key).asc_nulls_last(), F.col(STATUS).asc_nulls_last()
    )


def shares(rows: DataFrame, key: str, order: str = "share") -> DataFrame:
    """``(key, status, Jumlah, Total, Persentase)``.

    ``order='share'`` sorts by percentage across all keys (the team chart); ``order='key'``
    sorts by key, then percentage descending (the person chart).
    """
    result = with_share(with_key_total(status_counts(rows, key), key, "Total"))
    if order == "share":
        sort: list[Column] = [F.col("Persentase").asc(), F.col(key).asc_nulls_last()]
    else:
        sort = [F.col(key).asc_nulls_last(), F.col("Persentase").desc()]
    return result.orderBy(*sort, F.col(STATUS).asc_nulls_last())


def status_matrix(rows: DataFrame, key: str = TEAM, key_label: str = "TIM_KERJA") -> DataFrame:
    """Key by the three known statuses, with a total of those three only.

    One aggregate with conditional counts: a single shuffle, and the five columns exist even
    when a status never occurs.  NULL and stray statuses count nowhere.
    """
    counted = rows.groupBy(key).agg(
        F.count_if(F.col(STATUS) == HADIR).alias("HADIR"),
        F.count_if(F.col(STATUS) == TANPA_KETERANGAN).alias("TANPA_KETERANGAN"),
        F.count_if(F.col(STATUS) == TIDAK_HADIR).alias("TIDAK_HADIR"),
    )
    return counted.select(
        F.col(key).alias(key_label),
        (F.col("HADIR") + F.col("TANPA_KETERANGAN") + F.col("TIDAK_HADIR")).alias("TOTAL_DISPOSISI"),
        "HADIR",
        "TANPA_KETERANGAN",
        "TIDAK_HADIR",
    ).orderBy(F.col(key_label).asc_nulls_last())


def status_series(team_counts: DataFrame) -> DataFrame:
    """Split team counts into one ordered series per status (the stacked bar chart's data).

    ``team_counts`` is one row per (team, status); each status's rows are numbered by team
    total, then team.
    """
    order = Window.partitionBy(STATUS).orderBy(
        F.col("Total_Disposisi").asc(), F.col(TEAM).asc_nulls_last()
    )
    return team_counts.select(
        STATUS,
        F.row_number().over(order).cast("int").alias("position"),
        TEAM,
        "Jumlah",
    ).orderBy(F.col(STATUS).asc_nulls_last(), "position")


def status_legend(spark) -> DataFrame:
    """The fixed three-entry legend: ordinal, status, colour."""
    return spark.createDataFrame(STATUS_LEGEND, "ordinal INT, status STRING, color STRING")


def statuses_present(spark, rows: DataFrame) -> DataFrame:
    """Legend entries whose status occurs exactly among ``rows``, in legend order."""
    present = rows.select(F.col(STATUS).alias("status")).where(F.col("status").isNotNull()).distinct()
    return (
        status_legend(spark)
        .join(present, "status", "left_semi")
        .select("ordinal", "status", "color")
        .orderBy("ordinal")
    )


def first_seen_choices(rows: DataFrame, column: str) -> DataFrame:
    """Every distinct value of ``column`` (NULL included) with the smallest ``no`` carrying it,
    in first-seen order: the choices of a picker."""
    return (
        rows.groupBy(column)
        .agg(F.min(NO).alias("first_no"))
        .orderBy(F.col("first_no").asc_nulls_last(), F.col(column).asc_nulls_last())
    )
