"""Incremental and streaming jobs over the tables folder.

Each job keeps its progress in ``state_dir``; by default a fresh folder under the output
root, so a call starts from nothing.  Pass the same ``state_dir`` to later runs to continue
where the previous run stopped.  Streams read the table's Parquet files from ``tables_dir``
(a folder that grows as files are delivered).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendlens.schema import STATUS, TEAM
from attendlens.sources.outputs import new_run_root, replace_table
from attendlens.sources.tables import SHEET_TABLE, read_sheet, read_table
from attendlens.streaming import calendar as calendar_stream
from attendlens.streaming import counts as count_stream
from attendlens.streaming import edits as edit_stream
from attendlens.streaming import exports as export_stream


def delivered(tables_dir: str, table: str) -> str:
    """Where a stream finds ``table``, be it a file or a folder of files.  A stream takes a single
    file only as a pattern; this one fits no other name."""
    return f"{tables_dir.rstrip('/')}/{table}.parque[t]"


def _drain(query) -> None:
    """Process everything available now, then stop the query."""
    query.processAllAvailable()
    query.stop()


def incremental_export_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One incremental run: append export files delivered since the last run to the sheet table."""
    state = state_dir or new_run_root(spark, "incremental_export_ingest")
    return export_stream.ingest_new_files(spark, read_table(spark, tables_dir, "sheet_exports"), state)


def stream_sheet_exports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Continuously load delivered export files; returns the sheet table once caught up."""
    state = state_dir or new_run_root(spark, "stream_sheet_exports")
    query = export_stream.start_export_stream(
        spark, delivered(tables_dir, "sheet_exports"), state, available_now=False, processing_time="1 second"
    )
    _drain(query)
    return export_stream.loaded_rows(spark, state)


def stream_calendar_events(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One numbered calendar event per loaded export record, kept up to date as files arrive."""
    state = state_dir or new_run_root(spark, "stream_calendar_events")
    _drain(calendar_stream.start_calendar_stream(spark, delivered(tables_dir, "sheet_exports"), state))
    return calendar_stream.current_events(spark, state)


def stream_cell_edits_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge streamed cell edits into the current sheet; writes table ``current_sheet``."""
    state = state_dir or new_run_root(spark, "stream_cell_edits_upsert")
    sheet = read_sheet(spark, tables_dir)
    query = edit_stream.start_edit_stream(
        spark, delivered(tables_dir, "cell_edits"), sheet, state, available_now=False, processing_time="1 second"
    )
    _drain(query)
    return replace_table(spark, edit_stream.current_sheet(spark, state, sheet), state, "current_sheet")


def stream_edited_status_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Team and status counts of the current sheet, updated as cell edits stream in."""
    state = state_dir or new_run_root(spark, "stream_edited_status_counts")
    sheet = read_sheet(spark, tables_dir)
    query = edit_stream.start_edit_stream(
        spark, delivered(tables_dir, "cell_edits"), sheet, state, available_now=False, processing_time="1 second"
    )
    _drain(query)
    return edit_stream.current_counts(spark, state).select(TEAM, STATUS, "Jumlah", "Total_Disposisi")


def stream_team_attendance_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Team and status counts with team totals, updated as sheet rows arrive."""
    state = state_dir or new_run_root(spark, "stream_team_attendance_counts")
    query = count_stream.start_count_stream(
        spark, delivered(tables_dir, SHEET_TABLE), state, available_now=False, processing_time="1 second"
    )
    _drain(query)
    return count_stream.current_counts(spark, state).select(TEAM, STATUS, "Jumlah", "Total_Disposisi")


