"""Sheet rows read from CSV files, compared with Python's csv module."""

from __future__ import annotations

import csv

import pytest

from attendlens.schema import SHEET_COLUMNS
from attendlens.sources.tables import bind_columns_by_position, read_sheet, read_sheet_csv
from tests.conftest import rows_of


def test_sheet_csv_files_like_the_csv_module(spark, tmp_path):
    # Made-up cells with quotes, line breaks, tabs and missing values.
    cells = [' padded\t', 'a "quoted", cell', "two\nlines", "", "NA", "\tNA ", "é", "-"]
    for part in range(2):
        with open(tmp_path / f"part-{part}.csv", "w", encoding="utf-8", newline="") as handle:
            writer = csv.writer(handle, lineterminator="\n")
            writer.writerow([f"Kolom {k}" for k in range(17)])
            for row in range(20):
                writer.writerow([row if row % 5 else "", *[cells[(row + k + part) % len(cells)] for k in range(16)]])
    expected = []
    for part in range(2):
        with open(tmp_path / f"part-{part}.csv", encoding="utf-8", newline="") as handle:
            for no, *texts in list(csv.reader(handle))[1:]:
                tidy = [text.strip(" \t\n") for text in texts]
                expected.append((int(no) if no else None, *[None if text in ("", "NA") else text for text in tidy]))
    got = read_sheet_csv(spark, str(tmp_path))
    assert got.columns == SHEET_COLUMNS
    assert sorted(rows_of(got), key=str) == sorted(expected, key=str)


def test_columns_bind_by_position(spark, small):
    sheet = read_sheet(spark, small)
    renamed = sheet.toDF(*[f"Label {k}" for k in range(17)])
    assert rows_of(bind_columns_by_position(renamed)) == rows_of(sheet)
    with pytest.raises(ValueError):
        bind_columns_by_position(renamed.drop("Label 3"))
