"""Runs of consecutive missed meetings per person, computed without one task per person.

A person's meetings are cut into one chunk per day.  Each chunk is reduced to a small summary
(meetings, whether all were missed, the missed run at its start, the missed run at its end,
the longest run inside); summaries combine associatively, so each person's day summaries are
folded in date order.  A person's array holds at most one entry per calendar day, whatever
the number of rows, so a person holding a tenth of all rows never pulls their rows into one
window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_summaries(meetings: DataFrame, person: str = "person") -> DataFrame:
    """One summary per (person, day) from ``meetings`` = (person, start_ts, missed)."""
    by_day = Window.partitionBy(person, "day").orderBy("start_ts")
    marked = meetings.withColumn("day", F.to_date("start_ts")).withColumn(
        # Number of attended meetings up to and including this one: missed meetings sharing
        # it form one run.
        "__island",
        F.sum((~F.col("missed")).cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    runs = marked.where(F.col("missed")).groupBy(person, "day", "__island").agg(F.count(F.lit(1)).alias("__len"))
    day_stats = marked.groupBy(person, "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("__island").alias("__first_island"),
        F.max("__island").alias("__last_island"),
        F.min(F.when(~F.col("missed"), F.col("start_ts"))).alias("__first_attended"),
        F.max(F.when(~F.col("missed"), F.col("start_ts"))).alias("__last_attended"),
    )
    run_stats = runs.groupBy(person, "day").agg(
        F.max("__len").alias("longest"),
        F.max(F.when(F.col("__island") == 0, F.col("__len"))).alias("__head"),
        F.max_by("__len", "__island").alias("__tail_len"),
        F.max("__island").alias("__tail_island"),
    )
    joined = day_stats.join(run_stats, [person, "day"], "left")
    all_missed = F.col("__first_attended").isNull()
    return joined.select(
        person,
        "day",
        "n",
        all_missed.alias("all_missed"),
        F.coalesce(F.col("__head"), F.lit(0)).alias("head"),
        # The run at the end counts only if no attended meeting follows it that day.
        F.when(F.col("__tail_island") == F.col("__last_island"), F.col("__tail_len"))
        .otherwise(F.lit(0))
        .alias("tail"),
        F.coalesce(F.col("longest"), F.lit(0)).alias("longest"),
    )


def fold_days(summaries: DataFrame, person: str = "person") -> DataFrame:
    """Per person: meetings, longest missed run and the missed run ending at the last meeting."""
    gathered = summaries.groupBy(person).agg(
        F.array_sort(F.collect_list(F.struct("day", "n", "all_missed", "head", "tail", "longest"))).alias("days")
    )
    start = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(True).alias("all_missed"),
        F.lit(0).cast("long").alias("head"),
        F.lit(0).cast("long").alias("tail"),
        F.lit(0).cast("long").alias("longest"),
    )

    def combine(acc, d):
        tail = F.when(d["all_missed"], acc["tail"] + d["n"]).otherwise(d["tail"].cast("long"))
        head = F.when(acc["all_missed"], acc["n"] + d["head"]).otherwise(acc["head"])
        longest = F.greatest(acc["longest"], d["longest"].cast("long"), acc["tail"] + d["head"])
        return F.struct(
            (acc["n"] + d["n"]).alias("n"),
            (acc["all_missed"] & d["all_missed"]).alias("all_missed"),
            head.alias("head"),
            tail.alias("tail"),
            longest.alias("longest"),
        )

    folded = gathered.select(person, F.aggregate("days", start, combine).alias("s"))
    return folded.select(
        person,
        F.col("s.n").alias("meetings"),
        F.col("s.longest").cast("int").alias("longest_streak"),
        F.col("s.tail").cast("int").alias("current_streak"),
    )
