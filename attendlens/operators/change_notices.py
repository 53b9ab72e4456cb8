"""What sheet edits changed from one day to the next.

The edits of a cell are reduced to the last one of each day.  Walking through the days of a serial
number once then gives each day's values before and after, so the sheet is never rebuilt for a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendlens.functions.text import strip_spaces
from attendlens.functions.timestamps import format_display, parse_meeting_time, utc_date
from attendlens.operators.edits import distinct_edits
from attendlens.schema import END_TEXT, LETTER, LINK, NO, RECIPIENT, START_TEXT

FIELDS = (START_TEXT, END_TEXT, LINK, RECIPIENT)


def _shown(field: str, value: Column) -> Column:
    """The value that readers see; a time retyped in another form stays the same."""
    return format_display(parse_meeting_time(value)) if field in (START_TEXT, END_TEXT) else value


def daily_change_notices(sheet: DataFrame, edits: DataFrame) -> DataFrame:
    """(day, no, letter, recipient, field, old_value, new_value): every cell of ``FIELDS`` that a UTC
    day's edits left different.  ``recipient`` is who the row is assigned to after that day."""
    usable = distinct_edits(edits).where(F.col("column").isin(*FIELDS) & F.col(NO).isNotNull())
    made = F.struct("edited_at", "edit_id", "new_value")
    daily = usable.groupBy(NO, utc_date(F.col("edited_at")).alias("day")).agg(
        *[F.max(F.when(F.col("column") == field, made)).alias(field) for field in FIELDS]
    )
    by_day = Window.partitionBy(NO).orderBy("day")
    until, before = by_day.rowsBetween(Window.unboundedPreceding, 0), by_day.rowsBetween(Window.unboundedPreceding, -1)
    # The structs tell a cell that was cleared from one that was never edited.
    history = daily.select(
        NO,
        "day",
        *[F.last(field, ignorenulls=True).over(until).alias(f"after_{field}") for field in FIELDS],
        *[F.last(field, ignorenulls=True).over(before).alias(f"before_{field}") for field in FIELDS],
    )
    rows = sheet.select(NO, strip_spaces(F.col(LETTER)).alias("letter"), *FIELDS).distinct().join(history, NO)

    def value(when: str, field: str) -> Column:
        edit = F.col(f"{when}_{field}")
        return F.when(edit.isNotNull(), edit["new_value"]).otherwise(F.col(field))

    changes = [
        F.struct(F.lit(field).alias("field"), _shown(field, value("before", field)).alias("old_value"), _shown(field, value("after", field)).alias("new_value"))
        for field in FIELDS
    ]
    found = rows.select("day", NO, "letter", value("after", RECIPIENT).alias("recipient"), F.inline(F.array(*changes)))
    return found.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).distinct()
