"""Calendar files and the clean assignment table."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

from attendlens.operators.cleaning import changed_spellings, clean_assignments, clean_marked, mark_repeats, row_place, unreadable
from attendlens.plans import assignments, dashboard
from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA
from attendlens.sources.feeds import write_calendars
from attendlens.sources.outputs import latest_version, output_root, read_latest, replace_table
from tests.conftest import rows_of


def read_calendar(path: str) -> list[dict[str, list[str]]]:
    """The events of one file, checking its structure line by line."""
    raw = open(path, "rb").read()
    assert raw.endswith(b"\r\n") and all(len(line) <= 75 for line in raw.split(b"\r\n"))
    lines = raw.decode().replace("\r\n ", "").split("\r\n")[:-1]
    assert lines[:2] == ["BEGIN:VCALENDAR", "VERSION:2.0"] and lines[-1] == "END:VCALENDAR"
    events: list[dict[str, list[str]]] = []
    for line in lines[3:-1]:
        name, _, value = line.partition(":")
        if name == "BEGIN":
            events.append(defaultdict(list))
        elif name != "END":
            events[-1][name].append(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], value))
    return events


def files_of(folder: str) -> list[str]:
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".ics"))


def test_calendar_files_hold_every_event(spark, tmp_path):
    long = "Rapat; ruang 3, lantai \\2\n" + "é😀 " * 40
    events = [
        ("Tim A/B", f"u{k}@x", "L", long if k % 2 else None, f"2025-03-{k % 28 + 1:02d}T09:00:00", None if k % 3 else "2026-01-01T10:00:00", "Luring", ["a@b.example"] * (k % 4))
        for k in range(300)
    ] + [("Tim C", "v@x", "L", "t", "2024-12-31T23:00:00", None, None, [])]
    schema = "calendarId string, uid string, letter string, title string, start string, end string, location string, attendees array<string>"
    table = spark.createDataFrame(events, schema).repartition(5)
    folder = write_calendars(table, str(tmp_path), "feeds", dt.datetime(2025, 1, 1))
    paths = files_of(folder)
    assert len(paths) == 2
    found = {event["UID"][0]: event for path in paths for event in read_calendar(path)}
    assert len(found) == len(events)
    for _, uid, _, title, start, end, location, attendees in events:
        event = found[uid]
        assert event["SUMMARY"] == ([title] if title else []) and event["LOCATION"] == ([location] if location else [])
        assert event["DTSTART"] == [start.replace("-", "").replace(":", "")] and len(event["DTEND"]) == bool(end)
        assert event["ATTENDEE"] == [f"mailto:{a}" for a in attendees]


def test_feeds_are_replaced_and_keep_every_uid(spark, small):
    first = dashboard.team_calendar_feeds(spark, small).select("uid")
    old = latest_version(spark, output_root(spark), "team_calendar_feeds")
    second = dashboard.team_calendar_feeds(spark, small).select("uid")
    new = latest_version(spark, output_root(spark), "team_calendar_feeds")
    uids = [row.uid for row in second.collect()]
    assert Counter(rows_of(first)) == Counter((u,) for u in uids) and len(set(uids)) == len(uids)
    assert new > old
    assert {e["UID"][0] for path in files_of(new.removeprefix("file:")) for e in read_calendar(path)} == set(uids)


def test_clean_assignments_of_odd_cells(spark):
    def row(**cells):
        return tuple(cells.get(name) for name in SHEET_COLUMNS)

    person, team, status, email = "penerima_disposisi", "timkerja_penerima_disposisi", "kehadiran_penerima_disposisi", "email_penerima_disposisi"
    rows = [
        row(no=1, **{person: " Ana  Sari ", team: "humas", status: " Hadir", email: "A@X.Example "}, tanggal_naskah="3 Maret 2025", hal=" x\t"),
        row(no=1, **{person: "ANA SARI", team: "Humas", status: "hadir", email: "a@x.example"}, tanggal_naskah="03/03/2025", hal="x"),
        row(no=2, **{person: "Ana Sari", team: "Humas"}, tanggal_mulai="TBA", hal="-"),
        row(no=2, **{person: "Ana Sari", team: "HUMAS"}, tanggal_mulai=None, hal="NA"),
        row(no=3, **{person: "budi"}, tanggal_mulai="2025-03-03 9:00"),
        row(no=4, **{person: "Budi"}),
    ]
    table = spark.createDataFrame(rows, SHEET_SCHEMA)
    got = {(r.no, r[person], r[team], r[status], r[email], r.tanggal_naskah, r.tanggal_mulai, r.hal) for r in clean_assignments(table).collect()}
    assert got == {
        (1, "Ana Sari", "Humas", "HADIR", "a@x.example", dt.date(2025, 3, 3), None, "x"),
        (2, "Ana Sari", "Humas", None, None, None, None, None),
        (3, "Budi", None, None, None, None, dt.datetime(2025, 3, 3, 9), None),
        (4, "Budi", None, None, None, None, None, None),
    }
    assert rows_of(unreadable(table)) == [rows[2]]


def test_marked_rows_are_cleaned_without_another_shuffle(spark, tmp_path):
    # Made-up rows: with and without a serial number, each person in two spellings.
    rows = [(no, *[None] * 10, name, *[None] * 5) for no in (None, 1, 2) for name in ("Ana", "ANA ", "budi", "Budi", "budi")]
    table = spark.createDataFrame(rows, SHEET_SCHEMA)
    marked = replace_table(spark, mark_repeats(table.withColumn("place", row_place()), "place"), str(tmp_path), "marked")
    spellings = replace_table(spark, changed_spellings(marked), str(tmp_path), "spellings")
    cleaned = clean_marked(marked, spellings)
    assert "hashpartitioning" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert marked.count() == 15
    assert Counter((r.no, r.penerima_disposisi) for r in cleaned.collect()) == Counter((no, name) for no in (None, 1, 2) for name in ("ANA", "budi"))


def test_build_covers_both_sources_without_repeats(spark, small):
    got = assignments.build_clean_assignments(spark, small)
    rows = rows_of(got)
    assert got.columns == SHEET_COLUMNS and len(set(rows)) == len(rows)
    assert len(rows_of(assignments.build_clean_assignments(spark, small))) == len(rows)
    edited = {r.no for r in assignments.apply_cell_edits(spark, small, write=False).select("no").collect()}
    exported = {r.no for r in assignments.load_sheet_exports(spark, small, write=False).select("no").collect()}
    assert {row[0] for row in rows} == edited | exported
    assert read_latest(spark, output_root(spark), "unreadable_assignments").columns == SHEET_COLUMNS
