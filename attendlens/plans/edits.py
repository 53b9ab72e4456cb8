"""Jobs over the cell-edit history: the current sheet, its past states and edit audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.functions.text import normalise_column_name
from attendlens.functions.timestamps import utc_date
from attendlens.operators import summaries
from attendlens.operators.change_notices import daily_change_notices
from attendlens.operators.edits import apply_edits, distinct_edits, edit_rejects
from attendlens.operators.history import sheet_history
from attendlens.operators.numbering import number_within_groups
from attendlens.operators.selection import keep_selected
from attendlens.schema import NO, STATUS, TEAM
from attendlens.sources.outputs import new_run_root, output_root, replace_table, write_table
from attendlens.sources.tables import read_sheet, read_table

EDITS_TABLE = "cell_edits"
# Instant a scheduled run of the as-of rebuild uses when none is given (UTC).
DEFAULT_AS_OF = "2025-07-01T00:00:00+00:00"


def instant(value: str | dt.datetime) -> F.Column:
    """A TIMESTAMP literal for an ISO instant; a value without zone is taken as UTC."""
    moment = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def current_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_edits(read_sheet(spark, tables_dir), read_table(spark, tables_dir, EDITS_TABLE))


def apply_cell_edits(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """The current sheet: every winning cell edit upserted into the base sheet.

    Writes the current sheet as table ``current_sheet`` and the edits that cannot apply to
    the quarantine table ``cell_edit_rejects``.  Rerunning recomputes the same winners from
    the whole history, so a rerun changes nothing.
    """
    sheet = read_sheet(spark, tables_dir)
    edits = read_table(spark, tables_dir, EDITS_TABLE)
    current = apply_edits(sheet, edits)
    if not write:
        return current
    root = output_root(spark)
    write_table(edit_rejects(sheet, edits), root, "cell_edit_rejects")
    return replace_table(spark, current, root, "current_sheet")


def cell_edit_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits naming an unknown column, or a serial number no sheet row carries."""
    return edit_rejects(read_sheet(spark, tables_dir), read_table(spark, tables_dir, EDITS_TABLE))


def sheet_as_of(spark: SparkSession, tables_dir: str, at: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sheet as it stood at instant ``at``: only edits made at or before it apply."""
    return apply_edits(
        read_sheet(spark, tables_dir), read_table(spark, tables_dir, EDITS_TABLE), until=instant(at)
    )


def build_sheet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every sheet row with the time in which it held; replaces table
    ``sheet_history``."""
    # Row ids must not change while the job runs, so the rows are written with them first.
    numbered = read_sheet(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id())
    rows = replace_table(spark, numbered, new_run_root(spark, "build_sheet_history"), "rows")
    history = sheet_history(rows, read_table(spark, tables_dir, EDITS_TABLE))
    return replace_table(spark, history, output_root(spark), "sheet_history")


def daily_schedule_change_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, the meetings that edits moved, relinked or reassigned."""
    return daily_change_notices(read_sheet(spark, tables_dir), read_table(spark, tables_dir, EDITS_TABLE))


def current_team_attendance_counts(
    spark: SparkSession, tables_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Team and status counts with team totals, over the sheet after all edits."""
    rows = keep_selected(current_sheet(spark, tables_dir), TEAM, teams)
    return summaries.counts_with_totals(rows, TEAM)


def status_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per serial number, every status edit in time order with the value it replaced.

    Numbering within each serial number uses the skew-safe global numbering, and the
    previous value is found by joining each edit to the one numbered just before it.
    """
    edits = distinct_edits(read_table(spark, tables_dir, EDITS_TABLE)).where(
        F.col("column") == STATUS
    ).select(NO, "edit_id", "edited_at", "new_value")
    numbered = number_within_groups(
        edits, [NO], [F.col("edited_at").asc(), F.col("edit_id").asc()], seq_col="seq"
    )
    before = numbered.select(
        (F.col("__gid") + 1).alias("__next"), F.col("new_value").alias("previous_value"), F.col(NO).alias("__prev_no")
    )
    joined = numbered.join(
        before, (numbered["__gid"] == before["__next"]) & numbered[NO].eqNullSafe(before["__prev_no"]), "left"
    )
    return joined.select(
        NO,
        F.col("seq").cast("int").alias("seq"),
        "edit_id",
        "edited_at",
        "new_value",
        F.when(F.col("seq") > 1, F.col("previous_value")).alias("previous_value"),
    )


def edit_activity_by_editor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits and distinct edited cells per editor and UTC month."""
    edits = distinct_edits(read_table(spark, tables_dir, EDITS_TABLE)).select(
        F.lower(F.trim(F.col("editor_email"))).alias("editor"),
        F.trunc(utc_date(F.col("edited_at")), "month").alias("month"),
        "edit_id",
        NO,
        normalise_column_name(F.col("column_name")).alias("column"),
    )
    return edits.groupBy("editor", "month").agg(
        F.countDistinct("edit_id").alias("edits"),
        F.countDistinct(NO, "column").alias("cells"),
    )
