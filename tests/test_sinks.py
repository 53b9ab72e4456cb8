"""Written outputs: the cross-tab CSV file and dashboard tables replaced whole."""

from __future__ import annotations

import glob
import os

from attendlens.plans import dashboard
from attendlens.schema import SHEET_COLUMNS, SHEET_SCHEMA
from attendlens.sources.outputs import latest_version


def test_cross_tab_csv_file(spark, tmp_path):
    # Made-up team names that need quoting.
    teams = ['Humas, Protokol', 'Tim "Data"', "Keuangan"]
    rows = []
    for i, (team, status) in enumerate(
        [(teams[0], "HADIR"), (teams[0], "TIDAK HADIR"), (teams[1], "TANPA KETERANGAN"), (teams[2], "IZIN")], 1
    ):
        values = dict.fromkeys(SHEET_COLUMNS)
        values.update(no=i, timkerja_penerima_disposisi=team, kehadiran_penerima_disposisi=status)
        rows.append(tuple(values[c] for c in SHEET_COLUMNS))
    tables = str(tmp_path / "tables")
    spark.createDataFrame(rows, SHEET_SCHEMA).coalesce(1).write.parquet(f"{tables}/disposition_log.parquet")
    out = str(tmp_path / "download")
    back = dashboard.team_matrix_csv_export(spark, tables, folder=out).collect()
    files = os.listdir(out)
    assert files == ["kehadiran_timker.csv"]
    with open(os.path.join(out, "kehadiran_timker.csv"), encoding="utf-8") as handle:
        text = handle.read()
    assert text.splitlines() == [
        "TIM KERJA,TOTAL DISPOSISI,HADIR,TANPA KETERANGAN,TIDAK HADIR",
        '"Humas, Protokol",2,1,0,1',
        "Keuangan,0,0,0,0",
        '"Tim ""Data""",1,0,1,0',
    ]
    assert [tuple(r) for r in back] == [
        ("Humas, Protokol", 2, 1, 0, 1),
        ("Keuangan", 0, 0, 0, 0),
        ('Tim "Data"', 1, 0, 1, 0),
    ]


def test_refresh_writes_whole_tables_and_reruns_alike(spark, small, tmp_path):
    out = str(tmp_path / "dashboard")
    first = {r.output: r.row_count for r in dashboard.refresh_dashboard_outputs(spark, small, out).collect()}
    second = {r.output: r.row_count for r in dashboard.refresh_dashboard_outputs(spark, small, out).collect()}
    assert first == second
    assert set(first) == {
        "team_picker_choices",
        "recipient_picker_choices",
        "calendar_events",
        "schedule_table",
        "team_attendance_counts",
        "team_attendance_matrix",
    }
    for name, count in first.items():
        versions = glob.glob(f"{out}/{name}/v-*")
        assert len(versions) == 2 and all(os.path.exists(f"{v}/_SUCCESS") for v in versions)
        newest = latest_version(spark, out, name)
        assert newest == max(versions, key=os.path.basename) or newest.endswith(os.path.basename(max(versions)))
        assert spark.read.parquet(newest).count() == count
