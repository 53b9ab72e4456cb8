"""Single steps of the dashboard reports, each runnable and checkable on its own.

Every report is a chain of small steps: filter by a selection, count per key and status,
attach a team total, take a percentage, pivot, sort, number, and the column rules for times
and labels.  Each step here runs over the whole sheet (the selection defaults to every
value), so a step can be timed, inspected with ``explain`` or compared in isolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions.timestamps import format_display, format_iso, pad_hour, parse_meeting_time, separate_with_t
from attendlens.operators import calendar, summaries
from attendlens.operators.numbering import number_rows
from attendlens.operators.selection import keep_selected
from attendlens.schema import (
    KNOWN_STATUSES,
    LINK,
    NO,
    RECIPIENT,
    SCHEDULE_COLUMNS,
    START_TEXT,
    STATUS,
    TEAM,
)
from attendlens.sources.tables import read_sheet

# Display labels of the schedule columns, as the table widget shows them.
DISPLAY_LABELS = [label.replace("_", " ") for _, label in SCHEDULE_COLUMNS]


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event fields derived per row, before numbering: parsed times, title, constants, body."""
    return calendar.event_rows(read_sheet(spark, tables_dir)).select(NO, *calendar.event_fields())


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten schedule columns of every row, unrenamed."""
    return read_sheet(spark, tables_dir).select(*[c for c, _ in SCHEDULE_COLUMNS])


def rename_for_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten schedule columns under their display labels (``Tanggal Naskah``, ...)."""
    return project_columns(spark, tables_dir).withColumnsRenamed(
        {c: label for (c, _), label in zip(SCHEDULE_COLUMNS, DISPLAY_LABELS)}
    )


def reorder_columns(spark: SparkSession, tables_dir: str, front: Sequence[str] = (TEAM, STATUS)) -> DataFrame:
    """The sheet with the ``front`` columns first and every other column after, in order."""
    sheet = read_sheet(spark, tables_dir)
    return sheet.select(*front, *[c for c in sheet.columns if c not in front])


def filter_by_team(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Rows whose team is selected (exact match; every team by default)."""
    return keep_selected(read_sheet(spark, tables_dir), TEAM, teams)


def filter_by_recipient(
    spark: SparkSession, tables_dir: str, recipients: Sequence[str] | None = None
) -> DataFrame:
    """Rows whose recipient is selected (exact match; every recipient by default)."""
    return keep_selected(read_sheet(spark, tables_dir), RECIPIENT, recipients)


def count_by_team_status(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Rows per observed (team, status) among selected teams."""
    return summaries.status_counts(keep_selected(read_sheet(spark, tables_dir), TEAM, teams), TEAM)


def count_by_recipient_status(
    spark: SparkSession, tables_dir: str, recipients: Sequence[str] | None = None
) -> DataFrame:
    """Rows per observed (recipient, status) among selected recipients."""
    return summaries.status_counts(keep_selected(read_sheet(spark, tables_dir), RECIPIENT, recipients), RECIPIENT)


def pivot_status_wide(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team counts pivoted to one column per known status, absent cells 0."""
    counts = count_by_team_status(spark, tables_dir, teams)
    wide = counts.groupBy(TEAM).pivot(STATUS, KNOWN_STATUSES).agg(F.sum("Jumlah"))
    return wide.fillna(0, subset=KNOWN_STATUSES).select(
        TEAM, *[F.col(f"`{s}`").cast("long").alias(s) for s in KNOWN_STATUSES]
    )


def row_total(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Each team's total over the three known statuses."""
    wide = pivot_status_wide(spark, tables_dir, teams)
    total = F.col(f"`{KNOWN_STATUSES[0]}`") + F.col(f"`{KNOWN_STATUSES[1]}`") + F.col(f"`{KNOWN_STATUSES[2]}`")
    return wide.select(F.col(TEAM).alias("TIM_KERJA"), total.alias("TOTAL_DISPOSISI"))


def team_total_window(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team and status counts with the team's total over all statuses attached."""
    return summaries.with_key_total(count_by_team_status(spark, tables_dir, teams), TEAM, "Total_Disposisi")


def percent_of_team(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team and status counts with the team total and the status's percentage of it."""
    counts = summaries.with_key_total(count_by_team_status(spark, tables_dir, teams), TEAM, "Total")
    return summaries.with_share(counts)


def chronological_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(row_id, no)``: every row numbered 1..N by start time, then serial number."""
    timed = calendar.with_meeting_times(read_sheet(spark, tables_dir)).select(
        NO, TEAM, calendar.event_title().alias("title"), LINK, "start_ts", "end_ts"
    )
    return number_rows(timed, calendar.event_order(), id_col="row_id").select("row_id", NO)


def sort_by_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in start-time order with their ``position``."""
    return chronological_row_id(spark, tables_dir).select(F.col("row_id").alias("position"), NO).orderBy("position")


def sort_by_team_total(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team counts ordered by team total, team and status, with their ``position``."""
    counts = team_total_window(spark, tables_dir, teams)
    order = [F.col("Total_Disposisi").asc(), F.col(TEAM).asc_nulls_last(), F.col(STATUS).asc_nulls_last()]
    return number_rows(counts, order, id_col="position").orderBy("position")


def sort_by_percent(spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None) -> DataFrame:
    """Team shares ordered by percentage across all teams, with their ``position``."""
    shares = percent_of_team(spark, tables_dir, teams)
    order = [F.col("Persentase").asc(), F.col(TEAM).asc_nulls_last(), F.col(STATUS).asc_nulls_last()]
    return number_rows(shares, order, id_col="position").orderBy("position")


def normalize_datetime_separator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start texts with every space replaced by ``T``."""
    return read_sheet(spark, tables_dir).select(NO, START_TEXT, separate_with_t(F.col(START_TEXT)).alias("normalized"))


def pad_single_digit_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start texts with a one-digit hour after ``T`` padded (``T9:`` becomes ``T09:``)."""
    padded = pad_hour(separate_with_t(F.col(START_TEXT)))
    return read_sheet(spark, tables_dir).select(NO, START_TEXT, padded.alias("padded"))


def format_iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed starts written ``YYYY-MM-DDTHH:MM:SS``."""
    return read_sheet(spark, tables_dir).select(NO, format_iso(parse_meeting_time(F.col(START_TEXT))).alias("start"))


def format_display_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed starts written ``YYYY-MM-DD HH:MM:SS``."""
    return read_sheet(spark, tables_dir).select(NO, format_display(parse_meeting_time(F.col(START_TEXT))).alias("start"))


def truncate_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 characters of each letter summary."""
    return read_sheet(spark, tables_dir).select(NO, calendar.event_title().alias("title"))


def cast_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial number, team and link as text."""
    return read_sheet(spark, tables_dir).select(
        F.col(NO).cast("string").alias("no"), F.col(TEAM).cast("string").alias("calendarId"), F.col(LINK).cast("string").alias("location")
    )


def prefix_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event body ``Disposisi ke: <team>``, ``NA`` for a missing team."""
    return read_sheet(spark, tables_dir).select(NO, calendar.event_body().alias("body"))
