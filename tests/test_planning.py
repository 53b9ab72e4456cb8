"""Common free time minute by minute, change notices by rebuilding the sheet, letter dates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from attendlens.functions.timestamps import parse_letter_date
from attendlens.operators.change_notices import FIELDS, daily_change_notices
from attendlens.operators.edits import apply_edits
from attendlens.operators.free_time import common_free_time
from attendlens.schema import SHEET_SCHEMA

MONDAY = dt.date(2025, 3, 3)
MINUTE = dt.timedelta(minutes=1)


def test_free_time_equals_a_minute_by_minute_count(spark):
    draw = random.Random(4)
    midnight = dt.datetime.combine(MONDAY, dt.time())
    meetings = []
    for person in "abcd":
        for _ in range(12):
            start = midnight + MINUTE * draw.randrange(-2000, 3 * 1440)
            meetings.append((person, start, start + MINUTE * draw.choice([15, 60, 60, 1440, 3000])))
    meetings += [("a", midnight + MINUTE * 100, midnight + MINUTE * 200), ("a", midnight + MINUTE * 200, midnight + MINUTE * 260)]
    groups = {1: "a", 2: "ab", 3: "abcd", 4: "x"}
    asked = spark.createDataFrame([(g, p, MONDAY) for g, people in groups.items() for p in people], "request_id long, person string, first_day date")
    table = spark.createDataFrame(meetings, "person string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = sorted(map(tuple, common_free_time(asked, table, days=3).collect()))

    expected = []
    for group, people in groups.items():
        free = [not any(p in people and s <= midnight + MINUTE * m < e for p, s, e in meetings) for m in range(3 * 1440)]
        edges = [m for m in range(3 * 1440 + 1) if (m > 0 and free[m - 1]) != (m < len(free) and free[m])]
        expected += [(group, len(people), midnight + MINUTE * a, midnight + MINUTE * b) for a, b in zip(edges[::2], edges[1::2])]
    assert got == sorted(expected)


def test_no_groups_give_no_free_time(spark):
    none = spark.createDataFrame([], "request_id long, person string, first_day date")
    table = spark.createDataFrame([], "person string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    assert common_free_time(none, table).count() == 0


def test_notices_equal_the_sheet_before_and_after_each_day(spark):
    draw = random.Random(6)
    values = {
        "tanggal_mulai": ["2025-03-03 9:00", "2025-03-03T09:00:00", "03/04/2025 9:00", "TBA", None],
        "tanggal_selesai": ["2025-03-03 10:00", None],
        "link_zoom_meeting": ["Luring", "-", None],
        "penerima_disposisi": ["Ana", "Budi", None],
        "keterangan": ["x", "y"],
    }
    sheet = spark.createDataFrame(
        [(no, *[draw.choice(values.get(c, [f"{c} {no}"])) for c in SHEET_SCHEMA.names[1:]]) for no in (1, 2, 2, 3, None)], SHEET_SCHEMA
    )
    noon = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
    edits = []
    for edit_id in range(60):
        column = draw.choice(list(values))
        edits.append((edit_id, draw.choice([1, 2, 3, 9]), column, draw.choice(values[column]), noon + dt.timedelta(hours=draw.randrange(0, 96, 6)), "e"))
    history = spark.createDataFrame(edits + edits[:5], "edit_id long, no long, column_name string, new_value string, edited_at timestamp, editor_email string")
    got = {tuple(r) for r in daily_change_notices(sheet, history).collect()}

    shown = {r.t: r.s for r in _shown_times(spark, values["tanggal_mulai"] + values["tanggal_selesai"])}
    expected = set()
    for day in range(6):
        opens = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
        numbered = sheet.coalesce(1).withColumn("keterangan_disposisi", F.monotonically_increasing_id().cast("string"))
        before, after = (
            {r.keterangan_disposisi: r for r in apply_edits(numbered, history.where(F.col("edited_at") < F.lit(end))).collect()}
            for end in (opens, opens + dt.timedelta(days=1))
        )
        for key, row in after.items():
            for field in FIELDS:
                old, new = before[key][field], row[field]
                if field.startswith("tanggal"):
                    old, new = shown[old], shown[new]
                if old != new:
                    expected.add((opens.date(), row.no, row.nomor_naskah, row.penerima_disposisi, field, old, new))
    assert got == expected and expected


def _shown_times(spark, texts):
    from attendlens.functions.timestamps import format_display, parse_meeting_time

    table = spark.createDataFrame([(t,) for t in set(texts)], "t string")
    return table.select("t", format_display(parse_meeting_time(F.col("t"))).alias("s")).collect()


def test_letter_dates(spark):
    dates = {
        " 2025-3-03\n": dt.date(2025, 3, 3),
        "3/4/2025": dt.date(2025, 4, 3),
        "3  MARET 2025": dt.date(2025, 3, 3),
        "31 Desember 2024": dt.date(2024, 12, 31),
        "30 Februari 2025": None,
        "31/04/2025": None,
        "3 March 2025": None,
        "2025/03/03": None,
        "": None,
        None: None,
    }
    table = spark.createDataFrame([(t,) for t in dates], "t string")
    assert {r.t: r.d for r in table.select("t", parse_letter_date(F.col("t")).alias("d")).collect()} == dates
