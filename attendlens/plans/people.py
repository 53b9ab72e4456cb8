"""Per-person jobs: absence streaks, overlapping bookings, upcoming meetings, identity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendlens.functions.text import is_known_status, letter_key, person_key, strip_spaces
from attendlens.functions.timestamps import utc_date
from attendlens.operators import free_time
from attendlens.operators.accounts import share_accounts
from attendlens.operators.calendar import with_meeting_times
from attendlens.operators.graph import star_components
from attendlens.operators.identity import name_mentions, resolve
from attendlens.operators.numbering import number_rows
from attendlens.operators.selection import request_picks
from attendlens.operators.streaks import day_summaries, fold_days
from attendlens.plans.edits import current_sheet
from attendlens.schema import EMAIL, HADIR, LETTER, LINK, MINUTES, RECIPIENT, STATUS
from attendlens.sources.tables import read_sheet, read_table

# Instant a scheduled run of the upcoming-meetings report uses when none is given.
DEFAULT_NOW = "2026-01-01T00:00:00"
# The same for reminders.
DEFAULT_REMINDER_TIME = "2026-10-01T00:00:00"
# Candidate lists per person are split over this many salted groups before the final top-k.
TOP_K_SALTS = 16


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_meeting_times(read_sheet(spark, tables_dir)).withColumns(
        {"person": person_key(F.col(RECIPIENT)), "letter": letter_key(F.col(LETTER))}
    )


def recipient_absence_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: meetings, the longest run of missed meetings and the current run."""
    rows = _keyed(spark, tables_dir).where(
        F.col("person").isNotNull() & F.col("start_ts").isNotNull() & is_known_status(F.col(STATUS))
    )
    meetings = rows.groupBy("person", "start_ts").agg(
        (~F.max((F.col(STATUS) == HADIR).cast("int")).cast("boolean")).alias("missed")
    )
    return fold_days(day_summaries(meetings))


def recipient_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People booked into overlapping meetings of different letters.

    Intervals are distinct (person, letter, start, end) with end after start.  Of two
    overlapping meetings, one starts while the other is running.  Each meeting is filed under
    the buckets it covers, whose size in hours is the power of two that fits its length, so
    it needs two at most however long it is.  Each start is looked up once for every bucket
    size that the person's meetings have.  Candidates are therefore meetings that run around
    the start, never all pairs of a person's meetings.
    """
    rows = _keyed(spark, tables_dir).where(
        F.col("person").isNotNull() & F.col("letter").isNotNull() & (F.col("end_ts") > F.col("start_ts"))
    )
    spans = rows.select("person", "letter", "start_ts", "end_ts").distinct()

    def hour(moment: Column) -> Column:
        return F.unix_date(moment.cast("date")) * 24 + F.hour(moment)

    started, ended = hour(F.col("start_ts")), hour(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    sized = spans.withColumn("level", F.ceil(F.log2(F.greatest(F.lit(1), ended - started + 1))).cast("int"))
    width = F.pow(F.lit(2), F.col("level"))
    buckets = F.array_distinct(F.array(F.floor(started / width), F.floor(ended / width)))
    running = sized.withColumn("bucket", F.explode(buckets)).alias("a")
    levels = sized.select("person", "level").distinct()
    starting = spans.join(levels, "person").withColumn("bucket", F.floor(started / width)).alias("b")
    pairs = running.join(
        starting,
        (F.col("a.person") == F.col("b.person"))
        & (F.col("a.level") == F.col("b.level"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.letter") != F.col("b.letter"))
        & (F.col("a.start_ts") <= F.col("b.start_ts"))
        & (F.col("b.start_ts") < F.col("a.end_ts")),
    )
    found = pairs.select(
        F.col("a.person").alias("person"),
        F.least(F.col("a.letter"), F.col("b.letter")).alias("letter_a"),
        F.greatest(F.col("a.letter"), F.col("b.letter")).alias("letter_b"),
        F.col("b.start_ts").alias("overlap_start"),
        F.least(F.col("a.end_ts"), F.col("b.end_ts")).alias("overlap_end"),
    )
    return found.distinct()


def common_free_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every group of people picked on the dashboard, when all of them are free in the seven
    days after the request."""
    picks = request_picks(read_table(spark, tables_dir, "selection_requests"), "recipient", "name")
    asked = read_table(spark, tables_dir, "selection_requests").select("request_id", F.date_add(utc_date(F.col("requested_at")), 1).alias("first_day"))
    groups = picks.select("request_id", person_key(F.col("name")).alias("person")).where("person is not null").distinct().join(asked, "request_id")
    meetings = _keyed(spark, tables_dir).where("person is not null and end_ts > start_ts").select("person", "start_ts", "end_ts")
    return free_time.common_free_time(groups, meetings)


def upcoming_meetings_per_recipient(
    spark: SparkSession, tables_dir: str, now: str | dt.datetime = DEFAULT_NOW, k: int = 5
) -> DataFrame:
    """Each person's next ``k`` meetings (distinct start and letter) at or after ``now``.

    Top-k runs in two rounds: first within salted sub-groups of each person, which keeps a
    person with many meetings spread over ``TOP_K_SALTS`` tasks, then over the at most
    ``k * TOP_K_SALTS`` survivors per person.
    """
    moment = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    rows = _keyed(spark, tables_dir).where(
        F.col("person").isNotNull()
        & F.col("letter").isNotNull()
        & (F.col("start_ts") >= F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz"))
    )
    meetings = rows.select("person", "start_ts", "letter").distinct()
    order = [F.col("start_ts").asc(), F.col("letter").asc()]
    salted = meetings.withColumn("__salt", F.pmod(F.xxhash64("start_ts", "letter"), F.lit(TOP_K_SALTS)))
    first_round = salted.withColumn(
        "__r", F.row_number().over(Window.partitionBy("person", "__salt").orderBy(*order))
    ).where(F.col("__r") <= k)
    ranked = first_round.withColumn("rank", F.row_number().over(Window.partitionBy("person").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "person", F.col("rank").cast("int").alias("rank"), "start_ts", "letter"
    )


def follow_up_reminders(spark: SparkSession, tables_dir: str, now: str | dt.datetime = DEFAULT_REMINDER_TIME) -> DataFrame:
    """Each person's past meetings that lack a status or, where they attended, minutes.

    The sheet is the edited one.  A reassigned row keeps its former recipient's address, so a
    person's address is the one that most rows gave them before edits.
    """
    moment = dt.datetime.fromisoformat(now) if isinstance(now, str) else now
    rows = with_meeting_times(current_sheet(spark, tables_dir)).withColumns({"person": person_key(F.col(RECIPIENT)), "letter": letter_key(F.col(LETTER))})
    over = F.greatest("start_ts", "end_ts") < F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    no_status, no_minutes = (F.coalesce(strip_spaces(F.col(c)) == "", F.lit(True)) for c in (STATUS, MINUTES))
    missing = F.when(no_status, "status").when((F.col(STATUS) == HADIR) & no_minutes, "minutes")
    due = rows.where("person is not null and letter is not null and start_ts is not null").where(over)
    reminders = due.select("person", "letter", "start_ts", missing.alias("missing")).where("missing is not null").distinct()

    address = F.lower(strip_spaces(F.col(EMAIL)))
    used = _keyed(spark, tables_dir).select("person", F.when(~address.isin("", "-"), address).alias("email")).dropna()
    counted = used.groupBy("person", "email").agg(F.count(F.lit(1)).alias("rows"))
    usual = counted.groupBy("person").agg(F.min_by("email", F.struct(-F.col("rows"), "email")).alias("email"))
    return reminders.join(usual, "person", "left").select("person", "email", "letter", "start_ts", "missing")


def conference_account_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An account for every online meeting, as few as possible and never one for two at a time."""
    online = F.lower(strip_spaces(F.col(LINK))).startswith("http")
    meetings = _keyed(spark, tables_dir).where(online & F.col("letter").isNotNull() & (F.col("end_ts") > F.col("start_ts")))
    return share_accounts(meetings.select("letter", "start_ts", "end_ts").distinct())


def coassignment_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of collaborators: people linked by being assigned the same letter.

    People get gap-free ids in code-point order.  Each letter is first turned into a star:
    every person of the letter is linked to the letter's smallest person, found with a
    map-side-combined ``min``.  That keeps every connection while never listing pairs of a
    letter's people, and the component search then runs on people alone.
    """
    links = (
        _keyed(spark, tables_dir)
        .select("person", "letter")
        .where(F.col("person").isNotNull() & F.col("letter").isNotNull())
        .distinct()
    )
    ids = number_rows(links.select("person").distinct(), [F.col("person").asc()], id_col="node")
    keyed = links.join(ids, "person")
    hubs = keyed.groupBy("letter").agg(F.min("node").alias("hub"))
    edges = keyed.join(hubs, "letter").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    components = star_components(edges)
    people_in = ids.join(components, "node", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("node"))
    )
    sizes = people_in.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    names = ids.select(F.col("node").alias("component"), F.col("person").alias("component_name"))
    return (
        people_in.join(sizes, "component")
        .join(names, "component")
        .select("person", F.col("component_name").alias("component"), "size")
    )


def recipient_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve recipient spellings into people.

    One row per (recipient cell as stored, name in it): the name as written, its key
    (titles, case and padding removed), the person it resolves to (the smallest key among
    keys sharing an e-mail address), the person's most frequent spelling, and the sheet rows
    carrying that cell.
    """
    mentions = name_mentions(read_sheet(spark, tables_dir), RECIPIENT, "email_penerima_disposisi")
    people_of = resolve(mentions)
    spelled = mentions.join(people_of, "name_key")
    per_cell = spelled.groupBy("recipient", "name", "name_key", "person_key").agg(F.count(F.lit(1)).alias("rows"))
    spelling_rank = Window.partitionBy("person_key").orderBy(F.col("__n").desc(), F.col("name").asc())
    # One row per (person, spelling): the window runs over distinct spellings only.
    spellings = (
        spelled.groupBy("person_key", "name")
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__r", F.row_number().over(spelling_rank))
        .where(F.col("__r") == 1)
        .select("person_key", F.col("name").alias("display_name"))
    )
    return per_cell.join(spellings, "person_key").select(
        "recipient", "name", "name_key", "person_key", "display_name", "rows"
    )
