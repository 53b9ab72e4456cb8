"""Attendance analytics beyond the dashboard: letters, senders, durations, time patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendlens.functions.text import is_known_status, letter_key, person_key, strip_spaces
from attendlens.functions.timestamps import minutes_between, parse_letter_date
from attendlens.operators.calendar import with_meeting_times
from attendlens.schema import HADIR, LETTER, SENDER, STATUS, TEAM, TANPA_KETERANGAN, TIDAK_HADIR
from attendlens.sources.tables import read_sheet


def letter_attendance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per letter: assignments, distinct people, status breakdown and first meeting start."""
    timed = with_meeting_times(read_sheet(spark, tables_dir)).withColumns(
        {"letter": letter_key(F.col(LETTER)), "person": person_key(F.col("penerima_disposisi"))}
    ).where(F.col("letter").isNotNull())
    status = F.col(STATUS)
    return timed.groupBy("letter").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.countDistinct("person").alias("recipients"),
        F.count_if(status == HADIR).alias("hadir"),
        F.count_if(status == TIDAK_HADIR).alias("tidak_hadir"),
        F.count_if(status == TANPA_KETERANGAN).alias("tanpa_keterangan"),
        F.count_if(status.isNotNull() & ~is_known_status(status)).alias("other_status"),
        F.count_if(status.isNull()).alias("no_status"),
        F.min("start_ts").alias("first_start"),
    )


def sender_meeting_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: letters, assignments, recorded statuses and the attended share."""
    rows = read_sheet(spark, tables_dir).select(
        F.when(strip_spaces(F.col(SENDER)) != "", strip_spaces(F.col(SENDER))).alias("sender"),
        letter_key(F.col(LETTER)).alias("letter"),
        STATUS,
    ).where(F.col("sender").isNotNull())
    counted = rows.groupBy("sender").agg(
        F.countDistinct("letter").alias("letters"),
        F.count(F.lit(1)).alias("assignments"),
        F.count_if(is_known_status(F.col(STATUS))).alias("known"),
        F.count_if(F.col(STATUS) == HADIR).alias("attended"),
    )
    return counted.withColumn(
        "attended_share", F.when(F.col("known") > 0, F.col("attended") / F.col("known"))
    )


def letter_follow_up_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and team: days from a letter's date to its meeting, negative if it came later."""
    days = F.datediff(F.to_date("start_ts"), parse_letter_date(F.col("tanggal_naskah")))
    rows = with_meeting_times(read_sheet(spark, tables_dir)).select(strip_spaces(F.col(SENDER)).alias("sender"), TEAM, days.alias("days"))
    return rows.where("sender != '' and days is not null").groupBy("sender", TEAM).agg(
        F.count(F.lit(1)).alias("assignments"),
        F.min("days").alias("min_days"),
        F.median("days").alias("median_days"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )


def meeting_start_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting starts by ISO weekday (1 Monday .. 7 Sunday) and wall-clock hour."""
    timed = with_meeting_times(read_sheet(spark, tables_dir)).where(F.col("start_ts").isNotNull())
    keyed = timed.select(
        (((F.dayofweek("start_ts") + 5) % 7) + 1).cast("int").alias("weekday"),
        F.hour("start_ts").cast("int").alias("hour"),
        letter_key(F.col(LETTER)).alias("letter"),
    )
    return keyed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("assignments"), F.countDistinct("letter").alias("letters")
    )


def meeting_durations(sheet: DataFrame) -> DataFrame:
    """``(team, minutes)`` for rows whose end is known and not before the start."""
    timed = with_meeting_times(sheet).where(F.col("end_ts") >= F.col("start_ts"))
    return timed.select(TEAM, minutes_between(F.col("start_ts"), F.col("end_ts")).alias("minutes"))


def meeting_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: meetings with usable times and their shortest, longest and mean length."""
    return meeting_durations(read_sheet(spark, tables_dir)).groupBy(TEAM).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.avg("minutes").alias("mean_minutes"),
    )


def team_monthly_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments per team, meeting month and status."""
    timed = with_meeting_times(read_sheet(spark, tables_dir)).where(F.col("start_ts").isNotNull())
    return timed.groupBy(TEAM, F.trunc(F.to_date("start_ts"), "month").alias("month"), STATUS).agg(
        F.count(F.lit(1)).alias("Jumlah")
    )


def team_rolling_attendance_rate(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each team's attendance rate over the trailing ``days`` days, on each day it met.

    Rows are first reduced to one row per (team, day); the trailing range window then runs
    over that small daily table, so a busy team never puts raw rows through one window.
    """
    timed = with_meeting_times(read_sheet(spark, tables_dir)).where(
        F.col(TEAM).isNotNull() & F.col("start_ts").isNotNull()
    )
    daily = timed.groupBy(TEAM, F.to_date("start_ts").alias("day")).agg(
        F.count_if(is_known_status(F.col(STATUS))).alias("known_day"),
        F.count_if(F.col(STATUS) == HADIR).alias("attended_day"),
    )
    trailing = (
        Window.partitionBy(TEAM)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        TEAM,
        "day",
        F.sum("known_day").over(trailing).alias("known"),
        F.sum("attended_day").over(trailing).alias("attended"),
    )
    return rolled.withColumn("rate", F.when(F.col("known") > 0, F.col("attended") / F.col("known")))


def team_attendance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's attendance rate per meeting month and its change from the team's
    previous month with meetings, to flag teams whose follow-up is slipping.

    Rows with a parsed start and a non-NULL team count; ``known`` counts the three known
    statuses and ``attended`` those exactly ``HADIR``; ``rate`` is attended / known (NULL
    when known is 0); ``change`` is rate minus the previous month's rate (NULL for a team's
    first month or when either rate is NULL).  The lag runs over one row per (team, month).
    """
    timed = with_meeting_times(read_sheet(spark, tables_dir)).where(
        F.col(TEAM).isNotNull() & F.col("start_ts").isNotNull()
    )
    monthly = timed.groupBy(TEAM, F.trunc(F.to_date("start_ts"), "month").alias("month")).agg(
        F.count_if(is_known_status(F.col(STATUS))).alias("known"),
        F.count_if(F.col(STATUS) == HADIR).alias("attended"),
    )
    rated = monthly.withColumn("rate", F.when(F.col("known") > 0, F.col("attended") / F.col("known")))
    previous = F.lag("rate").over(Window.partitionBy(TEAM).orderBy("month"))
    return rated.withColumn("change", F.col("rate") - previous)
