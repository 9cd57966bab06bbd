"""Test workbook jobs against hand-built files. The corrupt files are synthetic test data."""

import io
import os
import random
import zipfile
from datetime import datetime, timedelta

import pytest

from panelcast.plans import streams
from panelcast.sources.table import Table
from tests.builders import ERROR_CELL, NAN, make_training_workbook, make_xlsx, make_zip
from tests.compare import to_sorted_tuples
from tests.datasets import write_tables

ONE, TWO, THREE = (datetime(2024, 3, 31, hour) for hour in (1, 2, 3))
THREE_AM_EXCEL_SERIAL = 45382.125
PRICE_HEADER = ["measured_at", "eur_per_mwh"]


def truncate_sheet(content: bytes) -> bytes:
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name) for name in archive.namelist()}
    return make_zip(
        parts | {"xl/worksheets/sheet1.xml": parts["xl/worksheets/sheet1.xml"][:-20]}
    )


FIRST_WORKBOOK = make_training_workbook(
    consumption=[
        [7, "measured_at", None, "08"],
        [1.0, "2024-03-31T01:00:00+02:00", 99, 2.0],
        [3.0, "2024-03-31 02:00", None, "4.0"],
        [],
        [5.0, THREE_AM_EXCEL_SERIAL, None, 6.0],
        [5.5, "2024-03-31T03:00:00Z", None, ERROR_CELL],
        [9.0, "total"],
        [9.0],
        [ERROR_CELL, ""],
    ],
    prices=[
        PRICE_HEADER,
        [str(ONE), "n/a"],
        [str(ONE), 11],
        [str(TWO), 20],
        [str(TWO), 21],
        ["never", 1],
    ],
    groups=[
        ["region", "group_id", "segment"],
        ["old", 7],
        [" Å <&> ", "007", 5],
        ["bad", 7.5],
        ["new", 8, "farm"],
    ],
)
LATER_WORKBOOK = make_training_workbook(
    consumption=[["measured_at", 7.0], [str(TWO)]],
    prices=[PRICE_HEADER[::-1], [22, str(TWO)], [30, THREE_AM_EXCEL_SERIAL]],
    groups=[["group_id", "product"], [8, "spot"]],
    shared_strings=True,
)
LARGE_WORKBOOK = make_training_workbook(
    [["measured_at", 7], *[[str(ONE), -1]] * 5000], [PRICE_HEADER, [str(ONE), -1]]
)
REJECTED_WORKBOOKS = {
    20: ("unreadable", None),
    21: ("unreadable", b"export failed"),
    22: ("unreadable", FIRST_WORKBOOK[:-40]),
    23: ("unreadable", make_zip({"word/document.xml": "<document/>"})),
    24: ("unreadable", truncate_sheet(LARGE_WORKBOOK)),
    25: (
        "missing_sheet",
        make_xlsx(
            {"groups": [], "training_consumption": [["a"]], "Training_Prices": [["b"]]}
        ),
    ),
    26: ("missing_column", make_training_workbook([[], ["measured_at", 7]])),
    27: (
        "missing_column",
        make_training_workbook(
            [["measured_at", "x"]], prices=[["measured_at", "price"]]
        ),
    ),
    28: (
        "bad_label",
        make_training_workbook([["measured_at", 7, "07"], [str(ONE), -1, -1]]),
    ),
    29: ("bad_label", make_training_workbook([["measured_at", 7.5]])),
    30: ("bad_label", make_training_workbook([["measured_at", " 7"]])),
    31: ("bad_label", make_training_workbook([["measured_at", 1e30]])),
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    contents_by_id = {2: FIRST_WORKBOOK, 10: LATER_WORKBOOK} | {
        workbook_id: content for workbook_id, (_, content) in REJECTED_WORKBOOKS.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("delivery"),
        workbooks=[
            (workbook_id, "../same name.xlsx", content)
            for workbook_id, content in contents_by_id.items()
        ],
        meter_readings=[
            (1, 7, 1, ONE, 0.5, ONE),
            (2, 7, 2, ONE, 0.75, ONE),
            (3, 7, 1, TWO, 9.0, TWO),
        ],
        spot_prices=[(1, TWO, NAN), (2, TWO, 22.0), (3, None, 1.0)],
        customer_groups=[
            (7, "seven", "north", "mill", "fixed"),
            (9, "nine", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_workbook_panel,
    ],
)
def test_returns_no_rows_without_workbooks(spark, empty_tables, job):
    assert job(spark, empty_tables).isEmpty()


def reference_parse_timestamp(cell: str | float) -> datetime | None:
    if isinstance(cell, float):
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86400))
    try:
        return datetime.fromisoformat(cell.strip()).replace(tzinfo=None)
    except ValueError:
        return None
