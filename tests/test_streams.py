"""Incremental and streaming jobs equal their batch counterparts, across runs and restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from pyspark.sql import functions as F

from attendlens.operators.calendar import event_rows
from attendlens.operators.edits import apply_edits
from attendlens.plans import streams
from attendlens.sources.tables import read_sheet, read_table
from attendlens.streaming import counts as count_stream
from attendlens.streaming import edits as edit_stream


def deliver(df, folder: str, name: str, part: int) -> None:
    """Drop one Parquet file named like the table into the delivery folder."""
    staging = tempfile.mkdtemp(prefix="attendlens-staging-")
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    (written,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.rename(os.path.join(staging, written), f"{folder}/{name}-part{part:03d}.parquet")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_edit_stream_equals_batch_merge(spark, medium):
    sheet = read_sheet(spark, medium)
    edits = read_table(spark, medium, "cell_edits")
    source = tempfile.mkdtemp(prefix="attendlens-src-")
    state = tempfile.mkdtemp(prefix="attendlens-state-")
    # Deliver edits out of time order, with the last piece repeated.
    pieces = [edits.where(F.col("edit_id") % 3 == k) for k in (2, 0, 1)]
    for i, piece in enumerate(pieces + [pieces[-1]]):
        deliver(piece, source, "cell_edits", i)
    query = edit_stream.start_edit_stream(spark, source, sheet, state, file_pattern="cell_edits*.parquet", files_per_batch=1)
    query.awaitTermination()
    current = edit_stream.current_sheet(spark, state, sheet)
    assert rows(current) == rows(apply_edits(sheet, edits))
    counts = edit_stream.current_counts(spark, state)
    merged = apply_edits(sheet, edits).groupBy("timkerja_penerima_disposisi", "kehadiran_penerima_disposisi").count()
    assert Counter((r[0], r[1], r[2]) for r in counts.collect()) == rows(merged)


def test_edit_batch_keeps_only_what_it_counts(spark, small, monkeypatch):
    sheet, edits, kept = read_sheet(spark, small), read_table(spark, small, "cell_edits"), []
    checkpoint = type(sheet).checkpoint
    monkeypatch.setattr(type(sheet), "checkpoint", lambda rows, *a, **b: kept.append(rows.columns) or checkpoint(rows, *a, **b))
    edit_stream.edits_batch(spark, tempfile.mkdtemp(prefix="attendlens-state-"), sheet, edits, 0)
    assert kept == [["no", "timkerja_penerima_disposisi", "kehadiran_penerima_disposisi"]]


def test_edits_apply_to_a_part_of_the_columns(spark, small):
    sheet, edits = read_sheet(spark, small), read_table(spark, small, "cell_edits")
    part = ["no", "kehadiran_penerima_disposisi", "timkerja_penerima_disposisi"]
    got = apply_edits(sheet.select(*part), edits)
    assert rows(got.select(*part)) == rows(apply_edits(sheet, edits).select(*part))


def test_count_stream_restarts_without_double_counting(spark, medium):
    sheet = read_sheet(spark, medium)
    source = tempfile.mkdtemp(prefix="attendlens-src-")
    state = tempfile.mkdtemp(prefix="attendlens-state-")
    deliver(sheet.where(F.col("no") % 2 == 0), source, "disposition_log", 0)
    count_stream.start_count_stream(spark, source, state, file_pattern="disposition_log*.parquet").awaitTermination()
    deliver(sheet.where((F.col("no") % 2 != 0) | F.col("no").isNull()), source, "disposition_log", 1)
    count_stream.start_count_stream(spark, source, state, file_pattern="disposition_log*.parquet").awaitTermination()
    got = Counter((r[0], r[1], r[2]) for r in count_stream.current_counts(spark, state).collect())
    expected = rows(sheet.groupBy("timkerja_penerima_disposisi", "kehadiran_penerima_disposisi").count())
    assert got == expected
    assert os.path.isdir(os.path.join(state, "_checkpoint"))


def test_edit_stream_with_snapshots_equals_batch_merge(spark, medium, monkeypatch):
    sheet = read_sheet(spark, medium)
    edits = read_table(spark, medium, "cell_edits")
    monkeypatch.setattr(edit_stream, "SNAPSHOT_EVERY", 2)
    source = tempfile.mkdtemp(prefix="attendlens-src-")
    state = tempfile.mkdtemp(prefix="attendlens-state-")
    for k in range(5):
        deliver(edits.where(F.col("edit_id") % 5 == k), source, "cell_edits", k)
    query = edit_stream.start_edit_stream(spark, source, sheet, state, file_pattern="cell_edits*.parquet", files_per_batch=1)
    query.awaitTermination()
    assert os.path.isdir(os.path.join(state, "winner_snapshots", "batch=2"))
    assert rows(edit_stream.current_sheet(spark, state, sheet)) == rows(apply_edits(sheet, edits))
    counts = edit_stream.current_counts(spark, state)
    merged = apply_edits(sheet, edits).groupBy("timkerja_penerima_disposisi", "kehadiran_penerima_disposisi").count()
    assert Counter((r[0], r[1], r[2]) for r in counts.collect()) == rows(merged)


def test_tables_stored_as_folders(spark, small, tmp_path):
    """A table that is a folder of several files streams the same rows as a single file."""
    for name in ("sheet_exports", "cell_edits", "disposition_log"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.incremental_export_ingest, streams.stream_edited_status_counts, streams.stream_team_attendance_counts):
        expected, got = (Counter(map(tuple, job(spark, folder).drop("file_id", "record").collect())) for folder in (small, str(tmp_path)))
        assert expected and got == expected
    state = str(tmp_path / "state")
    first = streams.stream_team_attendance_counts(spark, str(tmp_path), state).collect()
    assert Counter(first) == Counter(streams.stream_team_attendance_counts(spark, str(tmp_path), state).collect())


def test_streams_read_only_the_table_they_name(spark, small, tmp_path):
    sheet = read_sheet(spark, small)
    sheet.write.parquet(str(tmp_path / "disposition_log.parquet"))
    sheet.write.parquet(str(tmp_path / "disposition_log_backup.parquet"))
    expected = rows(streams.stream_team_attendance_counts(spark, small))
    assert rows(streams.stream_team_attendance_counts(spark, str(tmp_path))) == expected
