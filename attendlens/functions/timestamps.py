"""Meeting-time parsing and formatting.

Sheet times are free text typed by people: ``2025-03-03 9:00:00``, ``2025-03-03T09:00``,
``03/04/2025 7:15:00`` (month first), ``2025/04/07 0:00:00``, bare dates, padded values and
placeholders such as ``menyusul``.  One rule turns them into zone-less wall-clock times:

1. trim surrounding white space;
2. replace every space with ``T`` and pad a one-digit hour (``T9:`` becomes ``T09:``);
3. replace every ``/`` with ``-`` and reorder a leading month-day-year to year-month-day;
4. accept only ``YYYY-M-D`` optionally followed by ``Thh:mm`` and ``:ss`` with up to six
   fraction digits, hours 00-23;
5. cast to ``timestamp_ntz``, which rejects impossible dates such as 30 February.

Anything else becomes NULL and the row stays.  Casting to ``timestamp_ntz`` never consults
the session time zone, so a time inside a daylight-saving gap is kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape a cleaned time must have before it is cast.
VALID_TIME_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$"
YEAR_LAST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})"
# White-space characters stripped from both ends of a time (space, tab, line breaks).
WHITE_SPACE = " \t\n\r\f\u000b"


def separate_with_t(text: Column) -> Column:
    """Every space made the ``T`` between date and time."""
    return F.translate(text, " ", "T")


def pad_hour(text: Column) -> Column:
    """A one-digit hour after ``T`` padded: ``T9:`` becomes ``T09:``."""
    return F.regexp_replace(text, r"T(\d):", "T0$1:")


def clean_time_text(text: Column, day_first: bool = False) -> Column:
    """Rewrite a sheet time into ISO shape (steps 1-3 of the rule); no validation yet.

    ``day_first`` reads a date that ends in the year as day-month-year.
    """
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    dashed = F.translate(pad_hour(separate_with_t(trimmed)), "/", "-")
    return F.regexp_replace(dashed, YEAR_LAST_PATTERN, "$3-$2-$1" if day_first else "$3-$1-$2")


def parse_meeting_time(text: Column, day_first: bool = False) -> Column:
    """Parse a sheet time into TIMESTAMP_NTZ; NULL when the text does not follow the rule."""
    cleaned = clean_time_text(text, day_first)
    return F.when(
        cleaned.rlike(VALID_TIME_PATTERN), cleaned.try_cast("timestamp_ntz")
    ).otherwise(F.lit(None).cast("timestamp_ntz"))


#: Month names that letter dates use, January first.
MONTH_NAMES = [
    "januari", "februari", "maret", "april", "mei", "juni", "juli", "agustus", "september", "oktober", "november", "desember",
]


def parse_letter_date(text: Column) -> Column:
    """A letter's date: ``2025-03-03``, ``3/3/2025`` (day first) or ``3 Maret 2025``.

    NULL when the text has another form or names a date that does not exist.
    """
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    named = r"^(\d{1,2})\s+([A-Za-z]+)\s+(\d{4})$"
    month = F.array_position(F.array(*map(F.lit, MONTH_NAMES)), F.lower(F.regexp_extract(trimmed, named, 2)))
    written = F.concat_ws("-", F.regexp_extract(trimmed, named, 3), month, F.regexp_extract(trimmed, named, 1))
    iso = (
        F.when(trimmed.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), trimmed)
        .when(trimmed.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.regexp_replace(trimmed, r"^(\d+)/(\d+)/(\d+)$", "$3-$2-$1"))
        .when(trimmed.rlike(named), written)
    )
    return iso.try_cast("date")


def format_display(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, fractions dropped; NULL stays NULL.

    Formatting goes through a cast, not ``date_format``, so no session zone is involved.
    """
    return F.substring(ts.cast("string"), 1, 19)


def format_iso(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, the form the calendar widget reads."""
    return F.translate(format_display(ts), " ", "T")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant (TIMESTAMP) in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes as a double for two TIMESTAMP_NTZ values.

    The difference of zone-less values is taken on the wall clock, so a meeting across a
    daylight-saving change keeps its written length.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
