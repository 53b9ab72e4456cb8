"""Calendar files (iCalendar, RFC 5545) written by Spark, one calendar to a file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attendlens.sources.outputs import hadoop_fs, new_version

LINE_END = "\r\n"
OPENING = LINE_END.join(["BEGIN:VCALENDAR", "VERSION:2.0", "PRODID:-//attendlens//team calendars//ID"])
CLOSING = "END:VCALENDAR"
#: A line holds 75 bytes: so many ASCII characters, or characters of up to four bytes each, after the
#: space that marks a continued line.
ASCII_LINE, WIDE_LINE = 74, 18


def _text(value: Column) -> Column:
    """Escape a text value; characters that a calendar may not hold go."""
    plain = F.regexp_replace(value, r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]", "")
    escaped = F.regexp_replace(plain, r"([\\;,])", r"\\$1")
    return F.regexp_replace(escaped, r"\r\n?|\n", r"\\n")


def _line(name: str, value: Column) -> Column:
    """One property, folded; NULL for a NULL value."""
    line = F.concat(F.lit(f"{name}:"), value)

    def folded(size: int) -> Column:
        return F.regexp_replace(line, rf"(?s)(.{{{size}}})(?!\z)", f"$1{LINE_END} ")

    return F.when(F.octet_length(line) == F.char_length(line), folded(ASCII_LINE)).otherwise(folded(WIDE_LINE))


def _compact(moment: Column) -> Column:
    return F.regexp_replace(moment, "[-:]", "")


def event_text(stamp: dt.datetime) -> Column:
    """A VEVENT of the columns uid, title, start, end, location and attendees."""

    def attendee(email: Column) -> Column:
        return _line("ATTENDEE", F.concat(F.lit("mailto:"), F.regexp_replace(email, r"\s", "%20")))

    return F.concat_ws(
        LINE_END,
        F.lit("BEGIN:VEVENT"),
        _line("UID", F.col("uid")),
        F.lit(f"DTSTAMP:{stamp:%Y%m%dT%H%M%SZ}"),
        _line("DTSTART", _compact(F.col("start"))),
        _line("DTEND", _compact(F.col("end"))),
        _line("SUMMARY", _text(F.col("title"))),
        _line("LOCATION", _text(F.col("location"))),
        F.transform("attendees", attendee),
        F.lit("END:VEVENT"),
    )


def write_calendars(events: DataFrame, root: str, name: str, stamp: dt.datetime) -> str:
    """Write ``events`` as files ``calendar=<calendarId>/year=<year>/calendar.ics`` of a new version of
    ``name``, and return its folder.  A calendar is cut by year, so no file grows without bound."""
    # Columns that cannot be null keep the order below when Spark writes by folder.
    place = [F.coalesce("calendarId", F.lit("")).alias("calendar"), F.coalesce(F.substring("start", 1, 4), F.lit("")).alias("year")]
    bodies = events.select(*place, F.lit(1).alias("part"), F.concat_ws(" ", "start", "uid").alias("order"), event_text(stamp).alias("value"))
    frames = [F.struct(F.lit(part).alias("part"), F.lit("").alias("order"), F.lit(text).alias("value")) for part, text in ((0, OPENING), (2, CLOSING))]
    lines = bodies.unionByName(bodies.select("calendar", "year").distinct().select("calendar", "year", F.inline(F.array(*frames))))
    ordered = lines.repartition("calendar", "year").sortWithinPartitions("calendar", "year", "part", "order")
    folder = new_version(root, name)
    ordered.select("calendar", "year", "value").write.partitionBy("calendar", "year").option("lineSep", LINE_END).text(folder)
    _name_calendars(events.sparkSession, folder)
    return folder


def _name_calendars(spark: SparkSession, folder: str) -> None:
    """Give the one file of each calendar and year, just written, the name that programs expect."""
    fs, path = hadoop_fs(spark, folder)
    files = fs.listFiles(path, True)
    while files.hasNext():
        written = files.next().getPath()
        if written.getName().startswith("part-"):
            fs.rename(written, hadoop_fs(spark, f"{written.getParent()}/calendar.ics")[1])
