"""Sharing out accounts so that no two meetings use one at the same time.

Imagine the free accounts in a queue.  A meeting takes the first of them when it starts and puts it
back at the end of the queue when it ends.  With as many accounts as meetings ever run at once, say
n, the first n meetings to start take accounts 1 to n, and the i-th takes the one that the (i-n)-th
meeting to end gave back.  So each meeting has one predecessor, known from two sorted numberings, and
meetings joined by such links share an account.  No task has to walk through the meetings in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendlens.operators.graph import star_components
from attendlens.operators.numbering import number_rows


def share_accounts(meetings: DataFrame) -> DataFrame:
    """Add ``account``, from 1 without gaps, to different ``meetings`` (start_ts, end_ts and what tells
    them apart); the end is later than the start.  A meeting may start as another one ends."""
    columns = meetings.columns
    by_start = number_rows(meetings, [F.col("start_ts").asc(), *map(F.col, columns)], id_col="place")
    by_end = number_rows(by_start, [F.col("end_ts").asc(), F.col("place").asc()], id_col="ended")
    # In the order of all starts and ends, a start comes after the ends at the same moment.
    moments = by_end.select(F.explode(F.array(F.struct(F.col("end_ts").alias("at"), F.lit(0).cast("long").alias("place")), F.struct(F.col("start_ts").alias("at"), "place"))).alias("m"))
    ordered = number_rows(moments.select("m.at", "m.place"), [F.col("at").asc(), F.col("place").asc()], id_col="moment")
    running = 2 * F.col("place") - F.col("moment")
    accounts = ordered.where("place > 0").agg(F.max(running)).first()[0] or 0

    before = by_end.select((F.col("ended") + accounts).alias("u"), F.col("place").alias("v"))
    links = by_end.select(F.col("place").alias("u")).join(before, "u")
    # The earliest meeting of a chain is one of the first n, whose place is its account.
    chains = star_components(links).withColumnRenamed("node", "place")
    shared = by_end.join(chains, "place", "left")
    return shared.select(*columns, F.coalesce("component", "place").cast("int").alias("account"))
