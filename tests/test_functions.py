import math
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from panelcast.functions import clock, numbers
from panelcast.functions.calendar import hourly_calendar_features
from tests.builders import NAN, create_df
from tests.datasets import DST_GAP_HOUR


def apply(spark, column_fn, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, data_type, expected):
    assert dict(zip(expected, apply(spark, column_fn, data_type, expected))) == expected


def test_parse_wall_clock_drops_time_zone_and_returns_null_for_invalid_input(spark):
    expected = {
        "2024-10-01T03:00:00+03:00": datetime(2024, 10, 1, 3),
        "2024-03-31T03:00:00.000Z": DST_GAP_HOUR,
        " 2024-06-01 03:15-05:30  ": datetime(2024, 6, 1, 3, 15),
        "2024-06-01 03:15:01.123456": datetime(2024, 6, 1, 3, 15, 1, 123456),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        "2023-02-29",
        "2024-6-1",
        "2024-06-01 24:00",
        "2024-06-01 03",
        "0000-01-01",
        "now",
        "",
        None,
    ]
    assert_maps(
        spark, clock.parse_wall_clock, "string", expected | dict.fromkeys(invalid)
    )


def test_dst_gap_hour_is_treated_as_regular_hour(spark):
    def apply_clock_functions(ts):
        midnight = clock.time_literal(datetime(2024, 3, 31))
        return struct(
            clock.format_iso_timestamp(ts),
            clock.add_hours(ts, 1),
            clock.hours_between(midnight, ts),
        )

    expected = ("2024-03-31T03:00:00.000Z", datetime(2024, 3, 31, 4), 3)
    assert apply(spark, apply_clock_functions, "timestamp_ntz", [DST_GAP_HOUR]) == [
        expected
    ]


def test_spreadsheet_serial_dates_round_to_nearest_second(spark):
    expected = {
        45382.1249999999: DST_GAP_HOUR,
        0.0: datetime(1899, 12, 30),
        1e300: None,
        -1e7: None,
    }
    assert_maps(spark, clock.from_spreadsheet_days, "double", expected)


def test_month_offsets_cross_year_boundary(spark):
    next_month = apply(
        spark,
        lambda ts: clock.month_index(clock.month_start(ts, 1)),
        "timestamp_ntz",
        [datetime(2024, 12, 31)],
    )
    assert next_month == [202501]
    assert clock.datetime_month_start(datetime(2024, 1, 31, 5), -13) == datetime(
        2022, 12, 1
    )


def test_calendar_features_for_weekend_and_null_timestamps(spark):
    timestamps = [datetime(2024, 9, 28, 6), None]
    actual = apply(
        spark,
        lambda ts: struct(*hourly_calendar_features(ts).values()),
        "timestamp_ntz",
        timestamps,
    )
    assert actual == [
        (6, 5, 9, 2024, 1, 1.0, 0.0),
        (None, None, None, None, 0, None, None),
    ]


def test_formats_numbers_with_decimal_comma_and_nine_decimal_places(spark):
    values = [1234.5, -2.0, -0.0, 1e-7, 1e21, NAN, None]
    expected = [
        "1234,500000000",
        "-2,000000000",
        "0,000000000",
        "0,000000100",
        f"{10**21},000000000",
        "nan",
        "nan",
    ]
    assert apply(spark, numbers.decimal_comma, "double", values) == expected
    assert_maps(
        spark,
        numbers.integer_decimal_comma,
        "bigint",
        {2**62 + 1: f"{2**62 + 1},000000000", None: "nan"},
    )


def test_parse_decimal_comma_returns_null_for_other_formats(spark):
    invalid = dict.fromkeys(
        ["1.5", "1 000,5", "1.000,5", ",5", "5,", "+1", "1e3", "nan", "", "1\n"]
    )
    assert_maps(
        spark,
        numbers.parse_decimal_comma,
        "string",
        {" -12,50 ": -12.5, "7": 7.0} | invalid,
    )


@given(
    st.lists(
        st.datetimes().map(lambda ts: ts.replace(microsecond=0, fold=0)), min_size=20
    )
)
def test_iso_timestamp_round_trip(spark, timestamps):
    assert (
        apply(
            spark,
            lambda ts: clock.parse_iso_timestamp(clock.format_iso_timestamp(ts)),
            "timestamp_ntz",
            timestamps,
        )
        == timestamps
    )


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_decimal_comma_round_trip(spark, values):
    actual = apply(
        spark,
        lambda value: numbers.parse_decimal_comma(numbers.decimal_comma(value)),
        "double",
        values,
    )
    assert all(
        abs(parsed - value) <= 5e-10 + 2 * math.ulp(value)
        for parsed, value in zip(actual, values)
    )
