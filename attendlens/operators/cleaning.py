"""One clean, typed assignment table from raw sheet rows of any origin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.functions.text import squash_spaces, strip_spaces
from attendlens.functions.timestamps import parse_letter_date, parse_meeting_time
from attendlens.schema import EMAIL, END_TEXT, NO, RECIPIENT, SHEET_COLUMNS, START_TEXT, STATUS, TEAM

LETTER_DATE = "tanggal_naskah"
#: How the cells that hold a date or time are read.
TIMES = {LETTER_DATE: parse_letter_date, START_TEXT: parse_meeting_time, END_TEXT: parse_meeting_time}
#: Cells that mean "nothing".
MISSING = ("", "NA", "-")
#: Cells whose values are spelled alike in all rows.
NAMES = (RECIPIENT, TEAM)
REPEATED = "repeated"


def unreadable(rows: DataFrame) -> DataFrame:
    """Rows, as they are, with text in a date or time cell that cannot be read."""
    wrong = [(strip_spaces(F.col(c)) != "") & read(F.col(c)).isNull() for c, read in TIMES.items()]
    return rows.where(F.coalesce(wrong[0], F.lit(False)) | F.coalesce(wrong[1], F.lit(False)) | F.coalesce(wrong[2], F.lit(False)))


def _clean_cell(name: str) -> Column:
    cell = F.col(name)
    if name == NO:
        return cell
    if name in TIMES:
        return TIMES[name](cell)
    text = squash_spaces(cell) if name in (RECIPIENT, TEAM, STATUS) else strip_spaces(cell)
    text = F.when(~text.isin(*MISSING), text)
    return {STATUS: F.upper, EMAIL: F.lower}.get(name, lambda same: same)(text)


def _alike(name: str) -> Column:
    """A cell's part in telling clean rows apart: names that differ only in case become one."""
    cell = _clean_cell(name)
    return F.lower(cell) if name in NAMES else cell.cast("string")


def row_place() -> Column:
    """A number that rows have in common if they are alike once clean: the serial number, or a hash
    of the row where there is none, so that such rows spread."""
    return F.coalesce(NO, F.xxhash64(*[_alike(name) for name in SHEET_COLUMNS]))


def mark_repeats(rows: DataFrame, place: str) -> DataFrame:
    """Add ``repeated``: false for one of all rows that are alike once clean, true for the others.

    ``place`` is the column with ``row_place``, which goes.  Rows that a join has already dealt out by
    it are not shuffled again.
    """
    digest = F.sha2(F.to_json(F.struct(*[_alike(name).alias(name) for name in SHEET_COLUMNS])), 256)
    nth = F.row_number().over(Window.partitionBy(place, "__digest").orderBy("__digest"))
    return rows.withColumn("__digest", digest).withColumn(REPEATED, nth > 1).drop("__digest", place)


def changed_spellings(rows: DataFrame) -> DataFrame:
    """(name, spelled, common): the spellings of people and teams that give way to the one that most
    of ``rows`` have, or to the first in code-point order among equally frequent ones."""
    names = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), _clean_cell(name).alias("spelled")) for name in NAMES]))
    spelled = rows.select(names.alias("n")).select("n.*").where(F.col("spelled").isNotNull()).groupBy("name", "spelled").agg(F.count(F.lit(1)).alias("rows"))
    common = spelled.groupBy("name", F.lower("spelled").alias("key")).agg(F.min_by("spelled", F.struct(-F.col("rows"), "spelled")).alias("common"))
    changed = spelled.withColumn("key", F.lower("spelled")).join(common, ["name", "key"]).where(F.col("spelled") != F.col("common"))
    return changed.select("name", "spelled", "common")


def clean_marked(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """``clean_assignments`` of rows that ``mark_repeats`` has marked.  With ``spellings`` read from a small
    table, no row is shuffled."""
    cleaned = rows.where(~F.col(REPEATED)).select(*[_clean_cell(name).alias(name) for name in SHEET_COLUMNS])
    for name in NAMES:
        changed = spellings.where(F.col("name") == name).select(F.col("spelled").alias(name), "common")
        joined = cleaned.join(changed, name, "left")
        cleaned = joined.withColumn(name, F.coalesce("common", name)).select(*SHEET_COLUMNS)
    return cleaned


def clean_assignments(rows: DataFrame) -> DataFrame:
    """Sheet rows with trimmed text, real dates and times, one spelling for each person and team, and
    no two rows alike.

    Unreadable dates and times are NULL, as are cells that are empty, ``NA`` or ``-``.
    """
    return clean_marked(mark_repeats(rows.withColumn("__place", row_place()), "__place"), changed_spellings(rows))
