"""Conversations as one row each, with their turns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text; one row a turn) as (conv_id, ``turns``): an array of
    (turn, role, text) in order of turn, nulls first.

    Turns of one number are ordered by role and text, so reruns agree.  A conversation must fit
    one task, as a document must; equal conversations are never brought together.
    """
    row = F.struct("turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
