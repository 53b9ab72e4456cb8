"""Selections made in the dashboard pickers, applied as filters.

A selection is matched byte for byte: case and padding matter and NULL never matches.
``None`` means "no choice made": every non-NULL value (the picker's select-all).  An empty
selection selects nothing, and Catalyst folds that filter into an empty relation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def selection_predicate(column: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return F.col(column).isNotNull()
    chosen = sorted({v for v in values if v is not None})
    if not chosen:
        return F.lit(False)
    return F.col(column).isin(chosen)


def keep_selected(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``; pushed into the Parquet scan."""
    return df.where(selection_predicate(column, values))


def request_picks(requests: DataFrame, tab: str, pick_column: str) -> DataFrame:
    """One row per (request_id, picked name) of the requests made on ``tab``.

    NULL names are dropped and a name picked twice counts once; requests with NULL or empty
    picks give no rows.
    """
    return (
        requests.where(F.col("tab") == tab)
        .select("request_id", F.explode("picks").alias(pick_column))
        .where(F.col(pick_column).isNotNull())
        .dropDuplicates(["request_id", pick_column])
    )
