"""Times in which nobody of a group has a meeting.

Busy times are cut at midnight, so that a group's week is seven small pieces of work and a person with
very many meetings is spread over days.  Within a day, a gap opens where a meeting starts later than
all earlier ones have ended; gaps that meet at midnight are then joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ONE_DAY = dt.timedelta(days=1)


def busy_days(meetings: DataFrame, first: Column, last: Column) -> DataFrame:
    """(person, day, busy_from, busy_to): ``meetings`` (person, start_ts, end_ts) cut into days
    between the dates ``first`` and ``last``."""
    start, end = F.to_date("start_ts"), F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    days = meetings.withColumns({"__first": F.greatest(start, first), "__last": F.least(end, last)}).where("__first <= __last")
    cut = days.withColumn("day", F.explode(F.sequence("__first", "__last")))
    midnight = F.col("day").cast("timestamp_ntz")
    return cut.select(
        "person", "day", F.greatest("start_ts", midnight).alias("busy_from"), F.least("end_ts", midnight + F.lit(ONE_DAY)).alias("busy_to")
    ).distinct()


def common_free_time(groups: DataFrame, meetings: DataFrame, days: int = 7) -> DataFrame:
    """(request_id, people, free_start, free_end): the longest stretches without any meeting.

    ``groups`` holds each person of a request once (request_id, person, first_day); the stretches lie
    in the ``days`` days from 00:00 on ``first_day``.  ``meetings`` are (person, start_ts, end_ts) with
    the end after the start.  A person without meetings is free throughout.
    """
    requests = groups.groupBy("request_id", "first_day").agg(F.count(F.lit(1)).cast("int").alias("people"))
    each_day = F.explode(F.sequence("first_day", F.date_add("first_day", days - 1))).alias("day")
    span = groups.agg(F.min("first_day").alias("first"), F.date_add(F.max("first_day"), days - 1).alias("last")).first()
    busy = busy_days(meetings, F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))
    taken = groups.select("request_id", "person", each_day).join(busy, ["person", "day"]).select("request_id", "day", "busy_from", "busy_to")
    # An empty meeting at each end of a day makes every gap lie between two meetings.
    midnight = F.col("day").cast("timestamp_ntz")
    edges = requests.select("request_id", each_day).select("request_id", "day", F.explode(F.array(midnight, midnight + F.lit(ONE_DAY))).alias("busy_from"))
    marked = taken.unionByName(edges.withColumn("busy_to", F.col("busy_from"))).distinct()

    earlier = Window.partitionBy("request_id", "day").orderBy("busy_from", "busy_to").rowsBetween(Window.unboundedPreceding, -1)
    gaps = marked.withColumn("free_start", F.max("busy_to").over(earlier)).where("busy_from > free_start")
    gaps = gaps.select("request_id", "free_start", F.col("busy_from").alias("free_end"))

    by_time = Window.partitionBy("request_id").orderBy("free_start")
    opens = F.coalesce(F.col("free_start") > F.lag("free_end").over(by_time), F.lit(True))
    stretches = gaps.withColumn("opens", opens.cast("int")).withColumn("stretch", F.sum("opens").over(by_time))
    joined = stretches.groupBy("request_id", "stretch").agg(F.min("free_start").alias("free_start"), F.max("free_end").alias("free_end"))
    return joined.join(requests, "request_id").select("request_id", "people", "free_start", "free_end")
