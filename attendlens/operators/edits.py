"""Cell edits: deciding the winning edit of each cell and upserting it into the sheet.

Rules.  Rows sharing an ``edit_id`` are copies of one edit.  An edit's column is its
``column_name`` trimmed, lower-cased, spaces made underscores; it must be one of the editable
columns.  Per (serial number, column) the edit with the latest ``edited_at`` wins, ties to the
larger ``edit_id``.  The winner's value (NULL included) replaces that cell in every sheet row
carrying the serial number.  Taking a maximum is idempotent and order-free, so applying the
same edits twice, or in another arrival order, gives the same sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendlens.functions.text import normalise_column_name
from attendlens.schema import EDITABLE_COLUMNS, NO, SHEET_COLUMNS


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per edit_id, with ``column`` (the normalised column name) added."""
    return edits.dropDuplicates(["edit_id"]).withColumn(
        "column", normalise_column_name(F.col("column_name"))
    )


def editable(edits: DataFrame) -> Column:
    return F.col("column").isin(EDITABLE_COLUMNS)


def winning_edits(edits: DataFrame, until: Column | None = None) -> DataFrame:
    """``(no, column, new_value, edited_at, edit_id)``: the winning edit of each edited cell.

    ``edits`` are raw cell-edit rows.  With ``until``, only edits made at or before that
    instant take part.  ``max`` over (edited_at, edit_id, value) is combined map-side, so a
    cell edited millions of times costs one row per map task in the shuffle.
    """
    usable = distinct_edits(edits).where(editable(edits) & F.col(NO).isNotNull())
    if until is not None:
        usable = usable.where(F.col("edited_at") <= until)
    won = usable.groupBy(NO, "column").agg(
        F.max(F.struct("edited_at", "edit_id", "new_value")).alias("w")
    )
    return won.select(NO, "column", "w.new_value", "w.edited_at", "w.edit_id")


def edits_by_row(winners: DataFrame, columns: Sequence[str] = EDITABLE_COLUMNS) -> DataFrame:
    """One row per serial number with one struct per column of ``columns`` (NULL when unedited).

    The struct keeps "edited to NULL" apart from "never edited".
    """
    return winners.groupBy(NO).agg(
        *[
            F.max(
                F.when(F.col("column") == c, F.struct(F.lit(True).alias("set"), F.col("new_value").alias("v")))
            ).alias(f"__e_{c}")
            for c in columns
        ]
    )


def _edited_cell(name: str, edited: Sequence[str]) -> Column:
    """Column ``name`` of rows joined with ``edits_by_row``."""
    if name not in edited:
        return F.col(name)
    return F.when(F.col(f"__e_{name}").isNotNull(), F.col(f"__e_{name}.v")).otherwise(F.col(name)).alias(name)


def apply_winning_edits(sheet: DataFrame, winners: DataFrame) -> DataFrame:
    """The sheet with every winning edit applied; one output row per sheet row.

    ``sheet`` may have only some of the sheet columns; the result has the same ones.

    Rows with a NULL serial number cannot be edited and bypass the join, so a large NULL
    group never lands in one join partition.
    """
    columns = [c for c in SHEET_COLUMNS if c in sheet.columns]
    edited = [c for c in columns if c in EDITABLE_COLUMNS]
    keyed = sheet.where(F.col(NO).isNotNull())
    unkeyed = sheet.where(F.col(NO).isNull())
    wide = edits_by_row(winners.where(F.col("column").isin(edited)), edited)
    current = keyed.join(wide, NO, "left").select(*[_edited_cell(c, edited) for c in columns])
    return current.unionByName(unkeyed.select(*columns))


def apply_edits_among(rows: DataFrame, edits: DataFrame, of_sheet: str, place: str) -> DataFrame:
    """``apply_edits`` for rows of which only some are of the sheet, those with ``of_sheet``.

    Rows are dealt out by ``place``, their serial number or any number if they have none, and stay so:
    a step that needs rows of one place together shuffles nothing.  The result has the sheet columns
    and ``place``.
    """
    wide = edits_by_row(winning_edits(edits)).withColumnRenamed(NO, "__no")
    can = F.col(of_sheet) & F.col(NO).isNotNull()
    joined = rows.join(wide, (F.col(place) == F.col("__no")) & can, "left")
    return joined.select(*[_edited_cell(c, EDITABLE_COLUMNS) for c in SHEET_COLUMNS], place)


def apply_edits(sheet: DataFrame, edits: DataFrame, until: Column | None = None) -> DataFrame:
    return apply_winning_edits(sheet, winning_edits(edits, until))


def edit_rejects(sheet: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that cannot apply: ``unknown_column`` first, then ``unknown_row``."""
    distinct = distinct_edits(edits)
    known_rows = sheet.select(NO).where(F.col(NO).isNotNull()).distinct().withColumn("__row", F.lit(True))
    checked = distinct.join(known_rows, NO, "left")
    reason = F.when(~editable(distinct), F.lit("unknown_column")).when(
        F.col("__row").isNull(), F.lit("unknown_row")
    )
    return checked.select("edit_id", NO, "column_name", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
