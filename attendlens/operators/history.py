"""Every version of every sheet row, with the time in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.operators.edits import distinct_edits
from attendlens.schema import EDITABLE_COLUMNS, NO, SHEET_COLUMNS


def sheet_history(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """(valid_from, valid_to, sheet columns): one row for each version of each of ``rows``.

    ``rows`` are sheet rows with a ``row_id`` of their own.  The edits of a serial number are walked
    through once; an instant begins a version only of those rows in which it changes a cell.
    """
    usable = distinct_edits(edits).where(F.col("column").isin(EDITABLE_COLUMNS) & F.col(NO).isNotNull())
    instants = usable.groupBy(NO, "edited_at").agg(
        *[F.max(F.when(F.col("column") == c, F.struct("edit_id", "new_value"))).alias(c) for c in EDITABLE_COLUMNS]
    )
    in_time = Window.partitionBy(NO).orderBy("edited_at")
    spans = {"new": in_time.rowsBetween(Window.unboundedPreceding, 0), "old": in_time.rowsBetween(Window.unboundedPreceding, -1)}
    states = instants.select(
        NO, "edited_at", *[F.last(c, ignorenulls=True).over(span).alias(f"{when}_{c}") for when, span in spans.items() for c in EDITABLE_COLUMNS]
    )

    def cell(when: str, name: str) -> Column:
        edit = F.col(f"{when}_{name}")
        return F.when(edit.isNotNull(), edit["new_value"]).otherwise(F.col(name))

    # A state without edits stands for the first version, so one join gives all versions of a row and
    # the next version's start is found where the join put them: whole rows are shuffled once.
    first = usable.select(NO).distinct()
    joined = rows.where(F.col(NO).isNotNull()).join(states.unionByName(first, allowMissingColumns=True), NO, "left")
    changed = [~cell("new", c).eqNullSafe(cell("old", c)) for c in EDITABLE_COLUMNS]
    versions = joined.where(F.col("edited_at").isNull() | F.exists(F.array(*changed), lambda c: c)).select(
        "row_id", F.col("edited_at").alias("valid_from"), *[cell("new", c).alias(c) if c in EDITABLE_COLUMNS else F.col(c) for c in SHEET_COLUMNS]
    )
    until = F.lead("valid_from").over(Window.partitionBy(NO, "row_id").orderBy(F.col("valid_from").asc_nulls_first()))
    never = F.lit(None).cast("timestamp")
    unkeyed = rows.where(F.col(NO).isNull()).select(never.alias("valid_from"), never.alias("valid_to"), *SHEET_COLUMNS)
    return versions.select("valid_from", until.alias("valid_to"), *SHEET_COLUMNS).unionByName(unkeyed)
