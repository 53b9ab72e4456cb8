"""Calendar events, the days they cover and the month grid.

Every sheet row becomes one event, numbered 1..N by start time (NULL last), then serial
number.  Numbering always runs over the whole input so ids never depend on the month shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendlens.functions.text import letter_key, strip_spaces
from attendlens.functions.timestamps import format_iso, parse_meeting_time
from attendlens.operators.numbering import number_rows
from attendlens.schema import (
    EMAIL,
    END_TEXT,
    EVENT_BODY_PREFIX,
    EVENT_COLUMNS,
    EVENT_TITLE_CHARS,
    LETTER,
    LINK,
    NO,
    START_TEXT,
    SUMMARY,
    TEAM,
)

GRID_DAYS = 42


def with_meeting_times(rows: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts`` (TIMESTAMP_NTZ) parsed from the sheet's time texts."""
    return rows.withColumns(
        {"start_ts": parse_meeting_time(F.col(START_TEXT)), "end_ts": parse_meeting_time(F.col(END_TEXT))}
    )


def event_order() -> list[Column]:
    """Start time, then serial number, NULL last.  Rows tied on both are further ordered by
    the other columns an event shows, so tied rows that differ get reproducible ids."""
    return [
        F.col("start_ts").asc_nulls_last(),
        F.col(NO).asc_nulls_last(),
        F.col("end_ts").asc_nulls_last(),
        F.col(TEAM).asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col(LINK).asc_nulls_last(),
    ]


def event_title(summary: str = SUMMARY) -> Column:
    return F.substring(summary, 1, EVENT_TITLE_CHARS)


def event_body(team: str = TEAM) -> Column:
    """``Disposisi ke: <team>``, with ``NA`` for a missing team."""
    return F.concat(F.lit(EVENT_BODY_PREFIX), F.coalesce(team, F.lit("NA")))


def event_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What numbering and events need of each row: only the short title travels through the sort,
    never the full letter summary."""
    return with_meeting_times(rows).select(
        NO, TEAM, event_title().alias("title"), LINK, "start_ts", "end_ts", *keep
    )


def event_fields() -> list[Column]:
    """The event columns that follow from a row of ``event_rows``: all but the id."""
    return [
        F.col(TEAM).alias("calendarId"),
        F.col("title"),
        format_iso(F.col("start_ts")).alias("start"),
        format_iso(F.col("end_ts")).alias("end"),
        F.lit(False).alias("isAllDay"),
        F.lit("time").alias("category"),
        F.col(LINK).alias("location"),
        event_body().alias("body"),
    ]


def as_events(numbered: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``event_rows`` with their number ``event_no``, as calendar events."""
    return numbered.select(
        F.col("event_no").cast("string").alias("id"),
        *event_fields(),
        "event_no",
        "start_ts",
        "end_ts",
        *keep,
    )


def calendar_events(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One numbered event per row.

    Returns the nine widget columns plus ``event_no`` (the numeric id), ``start_ts`` and
    ``end_ts``, and any extra columns named in ``keep``.
    """
    return as_events(number_rows(event_rows(rows, keep), event_order(), id_col="event_no"), keep)


def team_events(rows: DataFrame) -> DataFrame:
    """One event per team, letter and start, with the addresses of all who were assigned to it.

    Where rows of an event differ, the first title and location in code-point order and the latest
    end count.  Rows without letter, team or start are no events.
    """
    email = F.lower(strip_spaces(F.col(EMAIL)))
    timed = with_meeting_times(rows).select(
        F.col(TEAM).alias("calendarId"),
        letter_key(F.col(LETTER)).alias("letter"),
        format_iso(F.col("start_ts")).alias("start"),
        event_title().alias("title"),
        format_iso(F.col("end_ts")).alias("end"),
        F.col(LINK).alias("location"),
        F.when(~email.isin("", "-"), email).alias("email"),
    )
    key = ["calendarId", "letter", "start"]
    events = timed.dropna(subset=key).groupBy(*key).agg(
        F.min("title").alias("title"), F.max("end").alias("end"), F.min("location").alias("location"), F.sort_array(F.collect_set("email")).alias("attendees")
    )
    uid = F.concat(F.sha2(F.to_json(F.array(*key)), 256), F.lit("@attendlens"))
    end = F.when(F.col("end") > F.col("start"), F.col("end")).alias("end")
    return events.select("calendarId", uid.alias("uid"), "letter", "title", "start", end, "location", "attendees")


def first_day(events: DataFrame) -> Column:
    return F.to_date(F.col("start_ts"))


def last_day(events: DataFrame) -> Column:
    """End date when the end is known and not before the start; else the start date."""
    return F.when(
        F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")), F.to_date(F.col("end_ts"))
    ).otherwise(F.to_date(F.col("start_ts")))


def covered_days(events: DataFrame, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """One row per (event, day it covers), optionally clipped to ``[lo, hi]``.

    Events without a start cover nothing.  Clipping happens before the explode, so a long
    event never produces days outside the range asked for.
    """
    timed = events.where(F.col("start_ts").isNotNull())
    first, last = first_day(timed), last_day(timed)
    if lo is not None:
        first = F.greatest(first, lo)
    if hi is not None:
        last = F.least(last, hi)
    clipped = timed.withColumns({"__first": first, "__last": last}).where(F.col("__first") <= F.col("__last"))
    return clipped.withColumn("day", F.explode(F.sequence(F.col("__first"), F.col("__last")))).drop(
        "__first", "__last"
    )


def grid_start(anchor: Column) -> Column:
    """Monday on or before the first day of the anchor's month."""
    return F.trunc(F.trunc(anchor, "month"), "week")


def month_view(events: DataFrame, anchor: str) -> DataFrame:
    """Events on each day of the 42-day grid of ``anchor``'s month, by day then id."""
    g0 = grid_start(F.to_date(F.lit(anchor)))
    days = covered_days(events, g0, F.date_add(g0, GRID_DAYS - 1))
    return days.select("day", *EVENT_COLUMNS, "event_no").orderBy("day", "event_no").drop("event_no")


def requested_month_views(events: DataFrame, anchors: DataFrame) -> DataFrame:
    """Month grids for many requests at once.

    ``anchors`` holds ``request_id`` and ``anchor`` (DATE).  Each request is expanded into its
    42 grid days and joined with the events' covered days on the day, an equi-join that
    Spark shuffles on the day (or broadcasts when adaptive execution finds a side small).
    Events are first clipped to the days between the first and the last requested grid day,
    so a mistyped end far in the future adds no rows.

    Rows come in no order.  Many requests show the same events, so the result is far larger than
    its inputs; it streams out of the join and is never shuffled or sorted itself.
    """
    grid = anchors.select(
        "request_id",
        F.explode(
            F.sequence(grid_start(F.col("anchor")), F.date_add(grid_start(F.col("anchor")), GRID_DAYS - 1))
        ).alias("day"),
    )
    span = grid.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    days = covered_days(events, F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    # The narrow side comes second: a sort-merge join holds that side's rows of a day in memory.
    return days.join(grid, "day").select("request_id", "day", *EVENT_COLUMNS)


def daily_load(rows: DataFrame) -> DataFrame:
    """Per covered day: assignments covering it and distinct trimmed letter numbers."""
    timed = with_meeting_times(rows).select("start_ts", "end_ts", letter_key(F.col("nomor_naskah")).alias("letter"))
    days = covered_days(timed)
    return (
        days.groupBy("day")
        .agg(F.count(F.lit(1)).alias("assignments"), F.countDistinct("letter").alias("letters"))
        .orderBy("day")
    )
