"""Approximate reports: sketches whose memory does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendlens.functions.text import person_key
from attendlens.plans.analytics import meeting_durations
from attendlens.schema import RECIPIENT, TEAM
from attendlens.sources.tables import read_sheet

# HyperLogLog sketch size (log2 of buckets): relative standard error about 0.8%.  Small
# cardinalities stay in the sketch's exact list mode.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
TOP_PEOPLE = 20


def approx_distinct_recipients_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different people each team's assignments went to.

    One HyperLogLog sketch per team, merged map-side: the shuffle carries one sketch per
    team and map task, never the (team, person) pairs.
    """
    rows = read_sheet(spark, tables_dir).select(TEAM, person_key(F.col(RECIPIENT)).alias("person")).where(
        F.col(TEAM).isNotNull() & F.col("person").isNotNull()
    )
    return rows.groupBy(TEAM).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person", HLL_LG_K)).alias("recipients")
    )


def approx_meeting_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile meeting length per team (minutes)."""
    durations = meeting_durations(read_sheet(spark, tables_dir))
    agg = durations.groupBy(TEAM).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.percentile_approx("minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        TEAM,
        "meetings",
        F.col("q")[0].alias("p50_minutes"),
        F.col("q")[1].alias("p90_minutes"),
        F.col("q")[2].alias("p99_minutes"),
    )


def approx_top_recipients(spark: SparkSession, tables_dir: str, k: int = TOP_PEOPLE) -> DataFrame:
    """The ``k`` people receiving the most assignments, with their counts.

    Counting per person combines map-side, so the shuffle carries one row per person and map
    task; the top ``k`` is then a bounded ``TakeOrderedAndProject``.  The counts are exact,
    which satisfies any error bound asked of an estimate.
    """
    people = read_sheet(spark, tables_dir).select(person_key(F.col(RECIPIENT)).alias("person")).where(
        F.col("person").isNotNull()
    )
    counted = people.groupBy("person").agg(F.count(F.lit(1)).alias("assignments"))
    top = counted.orderBy(F.col("assignments").desc(), F.col("person").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("assignments").desc(), F.col("person").asc())).cast("int")
    )
    return ranked.select("rank", "person", "assignments")
