"""Versions of the sheet, reminders and shared accounts, compared with plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from attendlens.functions.text import WHITE_SPACE
from attendlens.operators.accounts import share_accounts
from attendlens.operators.calendar import with_meeting_times
from attendlens.operators.history import sheet_history
from attendlens.plans import edits, people
from attendlens.schema import SHEET_COLUMNS
from attendlens.sources.tables import read_sheet, read_table
from tests.conftest import rows_of


def test_accounts_are_as_few_as_can_be(spark):
    draw = random.Random(8)
    noon = dt.datetime(2025, 3, 3, 12)
    spans = {(k, noon + dt.timedelta(hours=draw.randrange(60)), draw.choice([1, 1, 2, 3, 30])) for k in range(150)}
    meetings = [(k, start, start + dt.timedelta(hours=hours)) for k, start, hours in spans]
    got = share_accounts(spark.createDataFrame(meetings, "name long, start_ts timestamp_ntz, end_ts timestamp_ntz")).collect()
    assert sorted((r.name, r.start_ts, r.end_ts) for r in got) == sorted(meetings)
    at_once = max(sum(s <= moment < e for _, s, e in meetings) for _, moment, _ in meetings)
    assert {r.account for r in got} == set(range(1, at_once + 1))
    by_account = defaultdict(list)
    for row in got:
        by_account[row.account].append((row.start_ts, row.end_ts))
    for own in by_account.values():
        own.sort()
        assert all(end <= start for (_, end), (start, _) in zip(own, own[1:]))


def test_no_meetings_need_no_accounts(spark):
    assert share_accounts(spark.createDataFrame([], "start_ts timestamp_ntz, end_ts timestamp_ntz")).count() == 0


def test_history_holds_the_sheet_of_every_moment(spark, small):
    history = edits.build_sheet_history(spark, small).persist()
    first, last = read_table(spark, small, "cell_edits").select(F.min("edited_at"), F.max("edited_at")).first()
    for share in (-0.1, 0.0, 0.37, 0.8, 1.0):
        moment = (first + (last - first) * share).astimezone(dt.timezone.utc)
        at = edits.instant(moment)
        holding = history.where(F.coalesce(F.col("valid_from") <= at, F.lit(True)) & F.coalesce(F.col("valid_to") > at, F.lit(True)))
        assert Counter(rows_of(holding.select(SHEET_COLUMNS))) == Counter(rows_of(edits.sheet_as_of(spark, small, moment)))
    assert history.where("valid_from is null").count() == read_sheet(spark, small).count()
    assert history.where("valid_to <= valid_from").isEmpty()


def test_reminders_of_what_is_missing(spark, small):
    def tidy(text):
        return " ".join((text or "").split()).lower()

    addresses = defaultdict(Counter)
    for name, email in read_sheet(spark, small).select("penerima_disposisi", "email_penerima_disposisi").collect():
        address = (email or "").strip(WHITE_SPACE).lower()
        if address not in ("", "-"):
            addresses[tidy(name)][address] += 1
    expected = set()
    for row in with_meeting_times(edits.current_sheet(spark, small)).collect():
        person, letter = tidy(row.penerima_disposisi), (row.nomor_naskah or "").strip(WHITE_SPACE)
        if not person or not letter or row.start_ts is None or max(row.start_ts, row.end_ts or row.start_ts) >= dt.datetime(2026, 10, 1):
            continue
        status, minutes = row.kehadiran_penerima_disposisi, row.notulen_penerima_disposisi
        missing = "status" if not (status or "").strip(WHITE_SPACE) else "minutes" if status == "HADIR" and not (minutes or "").strip(WHITE_SPACE) else None
        if missing:
            email = min(addresses[person].items(), key=lambda item: (-item[1], item[0]), default=(None, 0))[0]
            expected.add((person, email, letter, row.start_ts, missing))
    got = rows_of(people.follow_up_reminders(spark, small))
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_history_shuffles_whole_rows_once(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = read_sheet(spark, small).selectExpr("monotonically_increasing_id() AS row_id", "*")
    plan = sheet_history(rows, read_table(spark, small, "cell_edits"))._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    # The edits are shuffled by serial number too; nothing is shuffled by row.
    assert shuffles and not any("row_id" in line for line in shuffles)
