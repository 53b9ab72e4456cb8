"""Physical plans: filters reach the scan, columns are pruned, no Python runs in the dashboard
jobs, and numbering never moves the sheet's rows through a single partition."""

from __future__ import annotations

import re

import pytest

from attendlens.operators.numbering import number_rows
from attendlens.plans import analytics, dashboard, edits, quality, steps
from attendlens.sources.tables import read_sheet

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        dashboard.team_attendance_counts,
        dashboard.team_attendance_matrix,
        dashboard.schedule_search,
        dashboard.calendar_month_view,
        edits.apply_cell_edits,
        quality.sheet_row_validation,
        analytics.team_rolling_attendance_rate,
        steps.pivot_status_wide,
    ],
)
def test_no_python_in_plan(spark, small, job):
    df = job(spark, small, write=False) if job in (edits.apply_cell_edits, quality.sheet_row_validation) else job(spark, small)
    assert not PYTHON_NODES.search(plan_of(df))


def test_selection_reaches_the_scan_and_columns_are_pruned(spark, small):
    df = dashboard.team_attendance_matrix(spark, small, teams=["Keuangan", "Humas"])
    df.collect()
    tree = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(timkerja_penerima_disposisi, [Humas,Keuangan])]" in tree or re.search(
        r"PushedFilters: \[.*In\(timkerja_penerima_disposisi", tree
    )
    assert "ReadSchema: struct<timkerja_penerima_disposisi:string,kehadiran_penerima_disposisi:string>" in tree


def test_numbering_keeps_rows_out_of_single_partitions(spark, small):
    from pyspark.sql import functions as F

    sheet = read_sheet(spark, small).select("no", "tanggal_mulai")
    numbered = number_rows(sheet, [F.col("tanggal_mulai").asc_nulls_last(), F.col("no").asc_nulls_last()])
    plan = plan_of(numbered)
    # The only single-partition step is the window over per-partition row counts, which
    # sits under a broadcast, never under the numbered rows themselves.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "Exchange" in line
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
