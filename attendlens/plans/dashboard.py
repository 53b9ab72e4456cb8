"""The dashboard's own outputs: attendance charts and cross-tab, pickers, calendar, schedule.

Selections default to ``None``, the picker's select-all: every non-NULL value.  An empty
list selects nothing and returns zero rows with the usual schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions.text import strip_spaces
from attendlens.operators import calendar, schedule, summaries
from attendlens.operators.selection import keep_selected
from attendlens.schema import (
    EVENT_COLUMNS,
    MATRIX_CSV_FILE,
    MATRIX_CSV_HEADER,
    MINUTES,
    NO,
    RECIPIENT,
    STATUS,
    TEAM,
)
from attendlens.sources.feeds import write_calendars
from attendlens.sources.outputs import new_run_root, output_root, replace_table
from attendlens.sources.sinks import read_csv_back, write_single_csv
from attendlens.sources.tables import read_sheet

# Search run by a scheduled run of the schedule search when no terms are given.
DEFAULT_SEARCH = {"Asal_Naskah": "internal", "Status_Kehadiran": "hadir"}


def team_attendance_counts(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Assignments per selected team and status, with each team's total (stacked bars)."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    return summaries.counts_with_totals(rows, TEAM)


def team_attendance_shares(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Each status's percentage of a selected team's assignments."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    return summaries.shares(rows, TEAM, order="share")


def team_attendance_matrix(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Team by known-status cross-tab; the total counts the three known statuses only."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    return summaries.status_matrix(rows)


def recipient_attendance_counts(
    spark: SparkSession, tables_dir: str, recipients: Sequence[str] | None = None
) -> DataFrame:
    """Assignments per selected person and status, no totals."""
    rows = keep_selected(read_sheet(spark, tables_dir), RECIPIENT, recipients)
    return summaries.status_counts(rows, RECIPIENT).orderBy(
        F.col(RECIPIENT).asc_nulls_last(), F.col(STATUS).asc_nulls_last()
    )


def recipient_attendance_shares(
    spark: SparkSession, tables_dir: str, recipients: Sequence[str] | None = None
) -> DataFrame:
    """Each status's percentage of a selected person's assignments."""
    rows = keep_selected(read_sheet(spark, tables_dir), RECIPIENT, recipients)
    return summaries.shares(rows, RECIPIENT, order="key")


def status_series(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """The team counts split into one ordered series per status."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    counts = summaries.with_key_total(summaries.status_counts(rows, TEAM), TEAM, "Total_Disposisi")
    return summaries.status_series(counts)


def statuses_present(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Chart legend: known statuses present in the selection, with their colours."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    return summaries.statuses_present(spark, rows)


def team_picker_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team value in first-seen order: the team picker's choices."""
    return summaries.first_seen_choices(read_sheet(spark, tables_dir), TEAM)


def recipient_picker_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipient value in first-seen order: the person picker's choices."""
    return summaries.first_seen_choices(read_sheet(spark, tables_dir), RECIPIENT)


def parse_meeting_times(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Sheet rows with their start and end texts parsed into wall-clock timestamps.

    Writes the typed times with the sheet rows as table ``sheet_times`` and returns it.
    """
    typed = calendar.with_meeting_times(read_sheet(spark, tables_dir)).select(
        NO, "tanggal_mulai", "tanggal_selesai", "start_ts", "end_ts"
    )
    if not write:
        return typed
    return replace_table(spark, typed, new_run_root(spark, "parse_meeting_times"), "sheet_times")


def calendar_events(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """One numbered calendar event per sheet row; writes the event table ``calendar_events``."""
    events = calendar.calendar_events(read_sheet(spark, tables_dir)).select(*EVENT_COLUMNS)
    if not write:
        return events
    return replace_table(spark, events, new_run_root(spark, "calendar_events"), "calendar_events")


def team_calendar_events(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Events of the selected teams, numbered within the selection."""
    rows = keep_selected(read_sheet(spark, tables_dir), TEAM, teams)
    return calendar.calendar_events(rows).select(*EVENT_COLUMNS)


def team_calendar_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's meetings, one event a letter and start with its attendees; also written as
    calendar files under ``team_calendar_feeds`` in the output folder.

    An event's ``uid`` follows from its team, letter and start, so subscribers keep their events when
    the files are replaced.
    """
    events = calendar.team_events(read_sheet(spark, tables_dir))
    written = replace_table(spark, events, new_run_root(spark, "team_calendar_feeds"), "team_events")
    write_calendars(written, output_root(spark), "team_calendar_feeds", dt.datetime.now(dt.timezone.utc))
    return written


def calendar_month_view(
    spark: SparkSession, tables_dir: str, anchor: str | None = None
) -> DataFrame:
    """Events on each day of the six-week, Monday-first grid of ``anchor``'s month, by default the
    present one."""
    events = calendar.calendar_events(read_sheet(spark, tables_dir))
    return calendar.month_view(events, anchor or dt.date.today().isoformat())


def daily_meeting_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: assignments and distinct letters whose meetings cover it."""
    return calendar.daily_load(read_sheet(spark, tables_dir))


def schedule_table(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The full schedule in sheet order; writes table ``schedule_table``."""
    rows = schedule.in_sheet_order(schedule.schedule_rows(read_sheet(spark, tables_dir)))
    if not write:
        return rows.drop(NO)
    written = replace_table(spark, rows, new_run_root(spark, "schedule_table"), "schedule_table")
    return schedule.in_sheet_order(written).drop(NO)


def schedule_search(
    spark: SparkSession, tables_dir: str, terms: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Schedule rows matching every non-empty per-column term, in sheet order."""
    chosen = DEFAULT_SEARCH if terms is None else terms
    rows = schedule.search(schedule.schedule_rows(read_sheet(spark, tables_dir)), chosen)
    return schedule.in_sheet_order(rows).drop(NO)


def schedule_sort_page(
    spark: SparkSession,
    tables_dir: str,
    sort_column: str | None = "Tanggal_Mulai",
    descending: bool = True,
    page: int = 0,
    page_size: int = 10,
    terms: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """One page of the schedule rows that match ``terms``, sorted by a column; by default the
    ten latest of all meetings."""
    rows = schedule.search(schedule.schedule_rows(read_sheet(spark, tables_dir)), terms or {})
    return schedule.sort_page(rows, sort_column, descending, page, page_size)


def recipient_schedule(
    spark: SparkSession, tables_dir: str, recipients: Sequence[str] | None = None
) -> DataFrame:
    """The selected people's own schedule rows, in meeting-time order."""
    rows = keep_selected(read_sheet(spark, tables_dir), RECIPIENT, recipients)
    timed = calendar.with_meeting_times(rows)
    shown = schedule.schedule_rows(timed, extra=("start_ts", F.col(RECIPIENT).alias("Penerima_Disposisi")))
    return shown.orderBy(F.col("start_ts").asc_nulls_last(), F.col(NO).asc_nulls_last()).select("Penerima_Disposisi", *schedule.SCHEDULE_LABELS)


def attended_without_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (team, recipient): attended assignments still lacking minutes."""
    rows = read_sheet(spark, tables_dir).where(
        (F.col(STATUS) == "HADIR") & F.coalesce(strip_spaces(F.col(MINUTES)) == "", F.lit(True))
    )
    return rows.groupBy(TEAM, RECIPIENT).agg(F.count(F.lit(1)).alias("rows"))


def team_matrix_csv_export(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None, folder: str | None = None
) -> DataFrame:
    """Write the team cross-tab as ``kehadiran_timker.csv`` and return the file read back.

    The header uses the display labels (``TIM KERJA``, ``TOTAL DISPOSISI``, ...); read back,
    each label has its spaces made underscores.
    """
    matrix = team_attendance_matrix(spark, tables_dir, teams)
    labelled = matrix.toDF(*MATRIX_CSV_HEADER)
    target_dir = folder or new_run_root(spark, "team_matrix_csv_export")
    path = write_single_csv(spark, labelled, target_dir, MATRIX_CSV_FILE)
    schema = ", ".join(
        f"`{label.replace(' ', '_')}` {'STRING' if i == 0 else 'BIGINT'}" for i, label in enumerate(MATRIX_CSV_HEADER)
    )
    return read_csv_back(spark, path, schema).orderBy(F.col("TIM_KERJA").asc_nulls_last())


def refresh_dashboard_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write every standing dashboard output; report the rows each holds.

    Writes the two picker lists, the calendar events, the schedule, and the team counts and
    cross-tab for every team, each as a new complete version of its table under ``out_dir``
    (by default ``dashboard`` under the output root).  Readers always see the newest
    complete version, so a rerun or a restart after a stop leaves whole tables behind.
    """
    root = out_dir or f"{output_root(spark)}/dashboard"
    builders = {
        "team_picker_choices": lambda: team_picker_choices(spark, tables_dir),
        "recipient_picker_choices": lambda: recipient_picker_choices(spark, tables_dir),
        "calendar_events": lambda: calendar_events(spark, tables_dir, write=False),
        "schedule_table": lambda: schedule_table(spark, tables_dir, write=False),
        "team_attendance_counts": lambda: team_attendance_counts(spark, tables_dir),
        "team_attendance_matrix": lambda: team_attendance_matrix(spark, tables_dir),
    }
    counts = []
    for name, build in builders.items():
        written = replace_table(spark, build(), root, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
