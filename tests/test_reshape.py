from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelcast.functions.clock import time_literal
from panelcast.operators.export import render_submissions
from panelcast.operators.reshape import (
    align_columns,
    group_columns,
    pivot_groups,
    pivot_pages,
    unpivot_groups,
)
from panelcast.sources.eu_csv import write_eu_csv
from tests.builders import NAN, PANEL_SCHEMA, create_df, hour, make_panel_rows
from tests.compare import to_sorted_tuples


def test_unpivot_then_pivot_averages_duplicates_and_drops_all_null_rows(spark):
    rows = [
        (hour(0), 1, NAN),
        (hour(0), 3, None),
        (hour(1), 5, 6),
        (hour(2), None, NAN),
    ]
    wide_df = create_df(
        spark, "measured_at timestamp_ntz, `100` int, `28` double", rows
    )
    long_df = unpivot_groups(wide_df, ["measured_at"], prefix="")
    assert long_df.count() == 8
    pivoted_df = pivot_groups(long_df, "consumption", group_columns(wide_df, prefix=""))
    assert pivoted_df.columns == wide_df.columns
    assert to_sorted_tuples(pivoted_df) == [(hour(0), 2, None), (hour(1), 5, 6)]


@given(
    st.dictionaries(
        st.tuples(st.integers(-5, 110), st.integers(0, 3).map(hour)),
        st.floats(-9, 9),
        min_size=9,
    )
)
def test_pivot_pages_round_trips_to_long_format(spark, cells):
    long_df = create_df(
        spark, PANEL_SCHEMA, [(*key, value) for key, value in cells.items()]
    )
    pages = to_sorted_tuples(pivot_pages(long_df, [], "consumption", page_size=3))
    group_ids = sorted({group_id for group_id, _ in cells})
    assert all(ids == group_ids[3 * page - 3 : 3 * page] for page, _, ids, _ in pages)
    unpivoted = {
        (group_id, ts): value
        for _, ts, ids, values in pages
        for group_id, value in zip(ids, values, strict=True)
    }
    assert {
        key: value for key, value in unpivoted.items() if value is not None
    } == cells


def test_rendered_submission_matches_pivoted_and_aligned_csv(spark, tmp_path):
    expected = [
        "3;measured_at;2;1",
        "0,000000000;2024-03-20T00:00:00.000Z;7,000000000;1,500000000",
        "0,000000000;2024-03-20T01:00:00.000Z;nan;-2,000000000",
    ]
    long_df = create_df(
        spark,
        PANEL_SCHEMA,
        make_panel_rows(1, [1.5, -2])
        + make_panel_rows(2, [7])
        + make_panel_rows(4, [9]),
    )
    wide_df = pivot_groups(long_df, "consumption", {"1": 1, "2": 2, "4": 4})
    aligned_df = (
        align_columns(wide_df, expected[0].split(";"))
        .coalesce(1)
        .sortWithinPartitions("measured_at")
    )
    write_eu_csv(aligned_df, str(tmp_path / "csv"))
    assert [path.read_text().splitlines() for path in tmp_path.glob("csv/*.csv")] == [
        expected
    ]

    forecast_columns = {
        "grain": lit("hourly"),
        "origin_at": time_literal(hour(-1)),
        "prediction": col("consumption"),
    }
    template_df = create_df(
        spark, "submission_templates", [(1, "hourly", "layout.csv", expected[0])]
    )
    assert to_sorted_tuples(
        render_submissions(long_df.withColumns(forecast_columns), template_df), "lines"
    ) == [(expected,)]
