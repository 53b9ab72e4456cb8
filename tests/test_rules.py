"""Properties of the column rules and of gap-free numbering."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attendlens.functions.text import snake_case
from attendlens.functions.timestamps import parse_meeting_time
from attendlens.operators.numbering import number_rows

VALID = re.compile(r"\d{4}-\d{1,2}-\d{1,2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?")


def reference_parse(text):
    """The meeting-time rule written out in plain Python."""
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v").replace(" ", "T")
    s = re.sub(r"T(\d):", r"T0\1:", s).replace("/", "-")
    s = re.sub(r"^(\d{1,2})-(\d{1,2})-(\d{4})", r"\3-\1-\2", s)
    if not VALID.fullmatch(s):
        return None
    date, _, clock = s.partition("T")
    y, m, d = (int(x) for x in date.split("-"))
    try:
        day = dt.date(y, m, d)
    except ValueError:
        return None
    if not clock:
        return dt.datetime(day.year, day.month, day.day)
    hms, _, frac = clock.partition(".")
    parts = [int(x) for x in hms.split(":")] + [0]
    micro = int((frac + "000000")[:6]) if frac else 0
    return dt.datetime(day.year, day.month, day.day, parts[0], parts[1], parts[2], micro)


digits = st.integers(min_value=0, max_value=99).map(str)
times = st.one_of(
    st.builds(lambda y, m, d, h, mi: f"{y}-{m}-{d} {h}:{mi}:00", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61).map(lambda x: f"{x:02d}")),
    st.builds(lambda m, d, y, h: f"{m:02d}/{d:02d}/{y} {h}:15:00", st.integers(1, 12), st.integers(1, 31), st.integers(2000, 2030), st.integers(0, 23)),
    st.builds(lambda y, m, d: f"  {y}/{m:02d}/{d:02d}  ", st.integers(2000, 2030), st.integers(1, 12), st.integers(1, 31)),
    st.text(alphabet="0123456789-/: T.abc", max_size=22),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(times, min_size=1, max_size=30))
def test_time_rule_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_meeting_time(F.col("t"))).collect()]
    assert got == [reference_parse(v) for v in values]


def test_time_rule_ignores_session_zone(spark):
    values = [("2025-03-09 2:30:00",), ("2025-11-02T01:30",), ("2025-03-30 02:15:00.5",)]
    df = spark.createDataFrame(values, "t string")
    seen = []
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/New_York", "Europe/Berlin", "Asia/Jakarta"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append([r[0] for r in df.select(parse_meeting_time(F.col("t"))).collect()])
    spark.conf.set("spark.sql.session.timeZone", before)
    assert all(s == seen[0] for s in seen)
    assert seen[0][0] == dt.datetime(2025, 3, 9, 2, 30)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=12))
def test_snake_case_is_idempotent(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    once = df.select(snake_case(F.col("label")).alias("c"))
    twice = once.select("c", snake_case(F.col("c")).alias("again")).collect()
    assert all(r.c == r.again for r in twice)
    assert all(re.fullmatch(r"[a-z_][a-z0-9_]*", r.c) for r in twice)


def test_numbering_is_gap_free_under_any_partitioning(spark):
    # Many ties and NULL keys on purpose.
    data = [(i % 7 if i % 11 else None, i % 3) for i in range(500)]
    for parts in (1, 3, 16):
        df = spark.createDataFrame(data, "a int, b int").repartition(parts)
        numbered = number_rows(df, [F.col("a").asc_nulls_last(), F.col("b").asc()]).collect()
        ids = sorted(r.row_id for r in numbered)
        assert ids == list(range(1, 501))
        ordered = sorted(numbered, key=lambda r: r.row_id)
        keys = [((r.a is None), r.a or 0, r.b) for r in ordered]
        assert keys == sorted(keys)


def test_utc_months_ignore_session_zone(spark, small):
    from collections import Counter

    from attendlens.plans import edits

    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    for zone in ("UTC", "America/New_York", "Asia/Jakarta"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append(Counter(tuple(r) for r in edits.edit_activity_by_editor(spark, small).collect()))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]


def _under_zones(spark, build, zones=("UTC", "America/New_York")):
    from collections import Counter

    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    for zone in zones:
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append(Counter(tuple(r) for r in build().collect()))
    spark.conf.set("spark.sql.session.timeZone", before)
    return seen


def test_time_derived_jobs_ignore_session_zone(spark, small):
    from attendlens.plans import analytics, people

    for job in (
        analytics.meeting_start_heatmap,
        analytics.team_monthly_attendance,
        analytics.meeting_duration_stats,
        analytics.team_rolling_attendance_rate,
        people.recipient_double_bookings,
        people.upcoming_meetings_per_recipient,
    ):
        first, second = _under_zones(spark, lambda: job(spark, small))
        assert first == second, job.__name__
