"""Data-quality jobs: what in the sheet would distort the dashboard, row by row and value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendlens.functions.text import (
    blank_to_null,
    is_known_status,
    letter_key,
    person_key,
    strip_spaces,
    team_key,
    tidy_status,
)
from attendlens.functions.timestamps import parse_meeting_time
from attendlens.operators.calendar import with_meeting_times
from attendlens.operators.quality import copy_groups, flag_repeated
from attendlens.schema import (
    EMAIL,
    END_TEXT,
    KNOWN_STATUSES,
    LETTER,
    NO,
    RECIPIENT,
    SHEET_COLUMNS,
    START_TEXT,
    STATUS,
    TEAM,
)
from attendlens.sources.outputs import new_run_root, replace_table, write_table
from attendlens.sources.tables import read_sheet


def unknown_status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status values outside the three known ones, and whether tidying would fix them."""
    rows = read_sheet(spark, tables_dir).where(~is_known_status(F.col(STATUS)))
    counted = rows.groupBy(F.col(STATUS).alias("status")).agg(F.count(F.lit(1)).alias("rows"))
    tidy = tidy_status(F.col("status"))
    return counted.select(
        "status",
        "rows",
        tidy.alias("tidy"),
        F.coalesce(tidy.isin(KNOWN_STATUSES), F.lit(False)).alias("tidy_known"),
    )


def unparseable_meeting_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct start or end text that the time rule cannot read, with its row count."""
    sheet = read_sheet(spark, tables_dir)
    values = sheet.select(
        F.explode(
            F.array(
                F.struct(F.lit("start").alias("field"), F.col(START_TEXT).alias("raw_value")),
                F.struct(F.lit("end").alias("field"), F.col(END_TEXT).alias("raw_value")),
            )
        ).alias("v")
    ).select("v.field", "v.raw_value")
    bad = values.where(
        F.col("raw_value").isNotNull()
        & (strip_spaces(F.col("raw_value")) != "")
        & parse_meeting_time(F.col("raw_value")).isNull()
    )
    return bad.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def end_before_start_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments whose parsed end lies strictly before their parsed start."""
    timed = with_meeting_times(read_sheet(spark, tables_dir))
    return timed.where(F.col("end_ts") < F.col("start_ts")).select(
        NO, LETTER, RECIPIENT, "start_ts", "end_ts"
    )


def team_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team spellings that differ only in case or white space, with rows per spelling."""
    counted = (
        read_sheet(spark, tables_dir)
        .where(F.col(TEAM).isNotNull())
        .groupBy(F.col(TEAM).alias("team"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("team_key", team_key(F.col("team")))
    )
    # One row per distinct spelling: the window sees the small distinct-value table only.
    variants = F.count(F.lit(1)).over(Window.partitionBy("team_key")).cast("int")
    return counted.select("team", "team_key", "rows", variants.alias("variants"))


def duplicate_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows pasted more than once: identical in all seventeen columns."""
    return copy_groups(read_sheet(spark, tables_dir)).where(F.col("copies") >= 2)


def reused_serial_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial numbers carried by rows that differ in content."""
    sheet = read_sheet(spark, tables_dir).where(F.col(NO).isNotNull())
    # Collapse copies first, so the per-number count of distinct contents is a plain count.
    contents = copy_groups(sheet)
    per_no = contents.groupBy(NO).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_no.where(F.col("distinct_rows") >= 2)


def duplicate_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters assigned more than once to the same person (case and padding ignored)."""
    keyed = read_sheet(spark, tables_dir).withColumns(
        {"letter": letter_key(F.col(LETTER)), "person": person_key(F.col(RECIPIENT))}
    ).where(F.col("letter").isNotNull() & F.col("person").isNotNull())
    contents = copy_groups(keyed, ["letter", "person", *SHEET_COLUMNS])
    per_pair = contents.groupBy("letter", "person").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_pair.where(F.col("rows") >= 2)


def recipient_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipient names linked to more than one e-mail address."""
    keyed = read_sheet(spark, tables_dir).select(
        blank_to_null(strip_spaces(F.col(RECIPIENT))).alias("recipient"),
        blank_to_null(F.lower(strip_spaces(F.col(EMAIL)))).alias("email"),
    ).where(F.col("recipient").isNotNull() & F.col("email").isNotNull() & (F.col("email") != "-"))
    pairs = keyed.groupBy("recipient", "email").agg(F.count(F.lit(1)).alias("n"))
    # The e-mail list is the report itself; pairs are distinct before they are gathered.
    per_name = pairs.groupBy("recipient").agg(
        F.sort_array(F.collect_list("email")).alias("emails"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("__emails"),
    )
    return per_name.where(F.col("__emails") >= 2).drop("__emails")


VALIDATION_FLAGS = [
    "bad_start",
    "missing_start",
    "bad_end",
    "end_before_start",
    "unknown_status",
    "missing_status",
    "missing_team",
    "missing_recipient",
    "repeated",
]


def row_flags(sheet: DataFrame) -> DataFrame:
    """The sheet with the nine problem flags appended (never NULL)."""
    timed = with_meeting_times(sheet)

    def blank(c: str):
        return F.col(c).isNull() | (strip_spaces(F.col(c)) == "")

    flagged = timed.withColumns(
        {
            "bad_start": ~blank(START_TEXT) & F.col("start_ts").isNull(),
            "missing_start": blank(START_TEXT),
            "bad_end": ~blank(END_TEXT) & F.col("end_ts").isNull(),
            "end_before_start": F.coalesce(F.col("end_ts") < F.col("start_ts"), F.lit(False)),
            "unknown_status": F.col(STATUS).isNotNull() & ~is_known_status(F.col(STATUS)),
            "missing_status": F.col(STATUS).isNull(),
            "missing_team": blank(TEAM),
            "missing_recipient": blank(RECIPIENT),
        }
    )
    return flag_repeated(flagged)


def sheet_row_validation(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Flag every row for the problems the reports are sensitive to.

    The flagged sheet (17 columns and 9 flags) is written once as ``sheet_row_flags``; rows
    with any flag are then copied from that table to the quarantine table
    ``sheet_quarantine``, so the flags are computed a single time.
    """
    flagged = row_flags(read_sheet(spark, tables_dir)).select(*SHEET_COLUMNS, *VALIDATION_FLAGS)
    if write:
        root = new_run_root(spark, "sheet_row_validation")
        flagged = replace_table(spark, flagged, root, "sheet_row_flags")
        any_flag = F.lit(False)
        for f in VALIDATION_FLAGS:
            any_flag = any_flag | F.col(f)
        write_table(flagged.where(any_flag), root, "sheet_quarantine")
    return flagged.select(NO, *VALIDATION_FLAGS)
