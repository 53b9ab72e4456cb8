"""The clean assignment table: the edited sheet and all exports in one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.operators.cleaning import changed_spellings, clean_marked, mark_repeats, row_place, unreadable
from attendlens.operators.edits import apply_edits_among
from attendlens.plans.edits import EDITS_TABLE, apply_cell_edits
from attendlens.plans.exports import load_sheet_exports
from attendlens.schema import SHEET_COLUMNS
from attendlens.sources.outputs import new_run_root, output_root, replace_table
from attendlens.sources.tables import SHEET_TABLE, read_sheet, read_table

#: The job, and the two that give the rows it combines.
__all__ = ["apply_cell_edits", "build_clean_assignments", "load_sheet_exports"]


def build_clean_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the sheet after edits with every export into table ``clean_assignments``, and copy rows
    with unreadable dates or times to table ``unreadable_assignments``.  Both are replaced whole."""
    sheet = read_sheet(spark, tables_dir).withColumn("of_sheet", F.lit(True))
    exported = load_sheet_exports(spark, tables_dir, write=False).select(*SHEET_COLUMNS, F.lit(False).alias("of_sheet"))
    placed = sheet.unionByName(exported).withColumn("place", row_place())
    edited = apply_edits_among(placed, read_table(spark, tables_dir, EDITS_TABLE), "of_sheet", "place")
    # Whole rows are shuffled once, for the edits; repeats are found where that leaves them.  Written,
    # since cleaning reads the rows several times.
    run = new_run_root(spark, "build_clean_assignments")
    rows = replace_table(spark, mark_repeats(edited, "place"), run, SHEET_TABLE)
    spellings = replace_table(spark, changed_spellings(rows), run, "spellings")
    root = output_root(spark)
    replace_table(spark, unreadable(rows).select(*SHEET_COLUMNS), root, "unreadable_assignments")
    return replace_table(spark, clean_marked(rows, spellings), root, "clean_assignments")
