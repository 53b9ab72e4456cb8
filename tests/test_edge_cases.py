"""Edge cases on eleven hand-made sheet rows: ties, NULL keys, unknown statuses, bad dates,
a daylight-saving gap and both edges of the month grid.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from attendlens.functions.timestamps import parse_meeting_time
from attendlens.operators import calendar
from attendlens.plans import dashboard, edits, quality
from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA
from attendlens.sources.outputs import OUTPUT_DIR_CONF, output_root, read_latest

ROWS = [
    # no, summary, start, end, recipient, team, status
    (1, "Rapat anggaran", "2025-03-03 9:00:00", "2025-03-03 11:00:00", "P1", "Keuangan", "HADIR"),
    (2, "Rapat anggaran", "2025-03-03T09:00:00", "2025-03-03T11:00:00", "P2", "Keuangan", "HADIR"),
    (3, "Résumé rapat koordinasi penyusunan laporan keuangan tahunan", "2025-03-01T8:30", "2025-03-01T9:30", "P1", "Keuangan", "TIDAK HADIR"),
    (4, 'Audit, "tahap 1"', "2025-02-23 13:00:00", "2025-02-25 15:00:00", "P2", "Keuangan", "TANPA KETERANGAN"),
    (5, "Sosialisasi", "03/04/2025 7:15:00", "03/04/2025 8:15:00", "P3", "Humas", "HADIR"),
    (6, "Pelatihan", "2025-04-06", "2025-04-08", "P3", "Humas", None),
    (7, None, "menyusul", None, "P4", "Humas", "IZIN"),
    (8, "Evaluasi", "2025-03-09 2:30:00", None, "P5", "Data", "HADIR"),
    (9, "Koordinasi", "2025-03-12 10:00:00", "2025-03-10 10:00:00", None, None, "HADIR"),
    (10, "Monitoring", "2025-02-30 10:00:00", None, "P5", "Data", "hadir"),
    (11, "Kunjungan", "2025/04/07 0:00:00", "2025/04/07 1:00:00", "P1", "Data", "TIDAK HADIR"),
]


def _sheet_row(no, summary, start, end, recipient, team, status):
    values = dict.fromkeys(SHEET_COLUMNS)
    values.update(
        no=no,
        isi_ringkas_surat=summary,
        tanggal_mulai=start,
        tanggal_selesai=end,
        penerima_disposisi=recipient,
        timkerja_penerima_disposisi=team,
        kehadiran_penerima_disposisi=status,
    )
    return tuple(values[c] for c in SHEET_COLUMNS)


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="attendlens-edge-")
    spark.createDataFrame([_sheet_row(*r) for r in ROWS], SHEET_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/disposition_log.parquet"
    )
    return folder


@pytest.fixture(scope="module", params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_events_numbered_by_start_then_serial(spark, tables, zoned):
    events = dashboard.calendar_events(spark, tables, write=False).collect()
    by_id = {int(e.id): e for e in events}
    assert sorted(by_id) == list(range(1, 12))
    expected = {
        1: ("2025-02-23T13:00:00", "2025-02-25T15:00:00"),
        2: ("2025-03-01T08:30:00", "2025-03-01T09:30:00"),
        3: ("2025-03-03T09:00:00", "2025-03-03T11:00:00"),
        4: ("2025-03-03T09:00:00", "2025-03-03T11:00:00"),
        5: ("2025-03-04T07:15:00", "2025-03-04T08:15:00"),
        6: ("2025-03-09T02:30:00", None),
        7: ("2025-03-12T10:00:00", "2025-03-10T10:00:00"),
        8: ("2025-04-06T00:00:00", "2025-04-08T00:00:00"),
        9: ("2025-04-07T00:00:00", "2025-04-07T01:00:00"),
        10: (None, None),
        11: (None, None),
    }
    for number, (start, end) in expected.items():
        assert (by_id[number].start, by_id[number].end) == (start, end)
    assert by_id[1].title == 'Audit, "tahap 1"'
    assert by_id[2].title == "Résumé rapat koordinasi penyusunan laporan keuanga"
    assert by_id[7].body == "Disposisi ke: NA" and by_id[7].calendarId is None
    assert by_id[10].title is None
    assert all(e.isAllDay is False and e.category == "time" for e in events)


def test_month_grid_clips_both_edges(spark, tables, zoned):
    view = dashboard.calendar_month_view(spark, tables, anchor="2025-03-15").collect()
    got = [(r.day, int(r.id)) for r in view]
    d = dt.date
    assert got == [
        (d(2025, 2, 24), 1),
        (d(2025, 2, 25), 1),
        (d(2025, 3, 1), 2),
        (d(2025, 3, 3), 3),
        (d(2025, 3, 3), 4),
        (d(2025, 3, 4), 5),
        (d(2025, 3, 9), 6),
        (d(2025, 3, 12), 7),
        (d(2025, 4, 6), 8),
    ]


def test_team_counts_shares_and_matrix(spark, tables):
    teams = ["Data", "Humas", "Keuangan"]
    counts = [tuple(r) for r in dashboard.team_attendance_counts(spark, tables, teams).collect()]
    assert counts == [
        ("Data", "HADIR", 1, 3),
        ("Data", "TIDAK HADIR", 1, 3),
        ("Data", "hadir", 1, 3),
        ("Humas", "HADIR", 1, 3),
        ("Humas", "IZIN", 1, 3),
        ("Humas", None, 1, 3),
        ("Keuangan", "HADIR", 2, 4),
        ("Keuangan", "TANPA KETERANGAN", 1, 4),
        ("Keuangan", "TIDAK HADIR", 1, 4),
    ]
    shares = {(r[0], r[1]): r.Persentase for r in dashboard.team_attendance_shares(spark, tables, teams).collect()}
    assert shares[("Data", "HADIR")] == pytest.approx(100 / 3)
    assert shares[("Keuangan", "HADIR")] == 50.0
    matrix = [tuple(r) for r in dashboard.team_attendance_matrix(spark, tables, teams).collect()]
    assert matrix == [("Data", 2, 1, 0, 1), ("Humas", 1, 1, 0, 0), ("Keuangan", 4, 2, 1, 1)]


def test_selection_rules(spark, tables):
    assert dashboard.team_attendance_counts(spark, tables, []).count() == 0
    assert dashboard.team_attendance_matrix(spark, tables, []).columns == [
        "TIM_KERJA", "TOTAL_DISPOSISI", "HADIR", "TANPA_KETERANGAN", "TIDAK_HADIR"
    ]
    assert dashboard.team_attendance_counts(spark, tables, ["humas"]).count() == 0
    humas = [tuple(r) for r in dashboard.team_attendance_matrix(spark, tables, ["Humas"]).collect()]
    assert humas == [("Humas", 1, 1, 0, 0)]
    legend = [tuple(r) for r in dashboard.statuses_present(spark, tables, ["Humas"]).collect()]
    assert legend == [(1, "HADIR", "#008000")]
    p1 = {r[1]: r.Jumlah for r in dashboard.recipient_attendance_counts(spark, tables, ["P1"]).collect()}
    assert p1 == {"HADIR": 1, "TIDAK HADIR": 2}


def test_picker_first_seen_order(spark, tables):
    teams = [r[0] for r in dashboard.team_picker_choices(spark, tables).collect()]
    assert teams == ["Keuangan", "Humas", "Data", None]


def test_search_and_paging(spark, tables):
    kept = dashboard.schedule_search(spark, tables, {"Status_Kehadiran": "hadir"}).collect()
    assert len(kept) == 8
    assert dashboard.schedule_search(spark, tables, {"Status_Kehadiran": "%"}).count() == 0
    assert dashboard.schedule_search(spark, tables, {"Status_Kehadiran": ""}).count() == 11
    page = dashboard.schedule_sort_page(spark, tables, "Tanggal_Mulai", False, page=1, page_size=4).collect()
    assert [r.position for r in page] == [5, 6, 7, 8]
    assert [r.Tanggal_Mulai for r in page] == [
        "2025-03-04 07:15:00", "2025-03-09 02:30:00", "2025-03-12 10:00:00", "2025-04-06 00:00:00"
    ]


def test_pages_cover_every_row_once(spark, tables):
    seen = []
    for page in range(4):
        seen += [r.position for r in dashboard.schedule_sort_page(spark, tables, "Hal", True, page, 3).collect()]
    assert seen == list(range(1, 12))


def test_validation_flags(spark, tables):
    flags = {r.no: r for r in quality.sheet_row_validation(spark, tables, write=False).collect()}
    assert flags[7].bad_start and not flags[7].missing_start
    assert flags[10].bad_start and flags[10].unknown_status
    assert flags[9].end_before_start and flags[9].missing_team and flags[9].missing_recipient
    assert flags[6].missing_status
    assert not any(r.repeated for r in flags.values())


def test_team_events_numbered_within_selection(spark, tables):
    events = dashboard.team_calendar_events(spark, tables, ["Humas"]).collect()
    got = sorted((int(e.id), e.start) for e in events)
    assert got == [(1, "2025-03-04T07:15:00"), (2, "2025-04-06T00:00:00"), (3, None)]
    assert dashboard.team_calendar_events(spark, tables, []).count() == 0


def test_day_first_dates_only_on_request(spark):
    text = F.lit("03/04/2025 7:15:00")
    row = spark.range(1).select(parse_meeting_time(text).alias("month_first"), parse_meeting_time(text, day_first=True).alias("day_first")).first()
    assert row.month_first == dt.datetime(2025, 3, 4, 7, 15)
    assert row.day_first == dt.datetime(2025, 4, 3, 7, 15)


def test_requested_months_clip_a_meeting_without_end_in_sight(spark):
    row = _sheet_row(1, "Rapat", "2025-03-31 9:00:00", "5025-03-31 9:00:00", "P1", "Data", "HADIR")
    events = calendar.calendar_events(spark.createDataFrame([row], SHEET_SCHEMA))
    anchors = spark.createDataFrame([(7, dt.date(2025, 3, 15)), (8, dt.date(2025, 2, 1))], "request_id long, anchor date")
    found = calendar.requested_month_views(events, anchors).select("request_id", "day").collect()
    # The grid of March ends on Sunday, 6 April; that of February ends before the meeting.
    assert [tuple(r) for r in found] == [(7, dt.date(2025, 3, 31) + dt.timedelta(days=k)) for k in range(7)]
    assert calendar.requested_month_views(events, anchors.where("false")).count() == 0


def test_requested_months_are_not_sorted_after_the_join(spark):
    row = _sheet_row(1, "Rapat", "2025-03-03 9:00:00", "2025-03-03 10:00:00", "P1", "Data", "HADIR")
    events = calendar.calendar_events(spark.createDataFrame([row] * 3, SHEET_SCHEMA))
    anchors = spark.createDataFrame([(k, dt.date(2025, 3, 15)) for k in range(4)], "request_id long, anchor date")
    found = calendar.requested_month_views(events, anchors)
    assert sorted((r.request_id, r.id) for r in found.collect()) == [(k, str(n)) for k in range(4) for n in (1, 2, 3)]
    # The views of all requests together are far larger than the sheet.
    assert "rangepartitioning" not in found._jdf.queryExecution().toString()


def test_written_tables_outlive_the_application(spark):
    chosen = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        root = output_root(spark)
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, chosen)
    # Spark's own checkpoint folder gets a new name in every application.
    shared, _, _ = spark.sparkContext.getCheckpointDir().rstrip("/").rpartition("/")
    assert root == f"{shared}/attendlens-tables"


def test_edits_update_one_current_sheet(spark, small):
    for _ in range(2):
        written = edits.apply_cell_edits(spark, small)
        newest = read_latest(spark, output_root(spark), "current_sheet")
        assert newest.inputFiles() and sorted(newest.inputFiles()) == sorted(written.inputFiles())
