"""Test that the incremental daily run matches a full-history forecast while reading only new data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, inline

from panelcast.feature_sets import HOURLY
from panelcast.functions.clock import time_literal
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import PANEL_KEY, build_panel, get_latest_rows
from panelcast.plans import routine
from panelcast.plans.context import Inputs
from panelcast.sources import filesystem
from panelcast.sources.arrivals import ArrivalLedger
from panelcast.sources.table import Table
from tests import datasets
from tests.builders import NAN, PANEL_SCHEMA, make_meter_readings, create_df, hour
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.work import measured

# Reading ID, group, meter, hour measured, value, hour received.
LATE_READINGS = [
    (1, 1, 9, -3, 7.0, 10),  # adds to an hour retained in state
    (1, 1, 9, -3, 7.0, 10),  # duplicate delivery
    (2, 1, 9, -900, 7.0, 10),  # predates the retained hours
    (3, 20, 9, -1510, 7.0, 11),  # inserts an hour into a sparse series
    (4, 30, 9, -1100, NAN, 12),  # leaves an inactive group's hour unchanged
    (5, 40, 9, -5000, None, 30),  # creates a new group
    (6, 1, 9, None, 7.0, 30),
]
# Correction ID, hour issued, group, hour measured, value.
RESTATEMENTS = [
    (1, -1, 1, -3, 50.0),  # takes precedence over the late reading for the same hour
    (2, -1, 2, -1, 50.0),
    (3, 5, 2, -1, 60.0),  # supersedes a correction from the previous run
    (3, 5, 2, -1, 60.0),  # duplicate delivery
    (4, 4, 2, -1, 70.0),  # has a higher ID, but was issued earlier
    (5, 5, 3, -2, NAN),  # retracts a value
    (6, 5, 4, -900, 50.0),  # predates the retained hours
    (7, 5, 20, -150, 50.0),  # inserts an hour into a sparse series
    (8, 5, 50, -10, 50.0),  # creates a new group
    (9, -1, 5, 20, 50.0),  # deferred until the hour it corrects
    (10, 30, 6, -1, 50.0),  # issued after both runs
    (11, 5, 7, None, 50.0),
]
# Maps each run hour to the (group, hour, value) corrections in effect.
EFFECTIVE_RESTATEMENTS = {
    0: [(1, -3, 50), (2, -1, 50)],
    24: [
        (1, -3, 50),
        (2, -1, 60),
        (3, -2, None),
        (4, -900, 50),
        (20, -150, 50),
        (50, -10, 50),
        (5, 20, 50),
    ],
}


@pytest.fixture
def folders(spark, tmp_path):
    """Return input, state and output paths, seeding the input with readings for dense, sparse and inactive groups."""
    tables_dir = Path(
        datasets.write_tables(tmp_path / "tables", model_trees=datasets.model_trees())
    )
    (tmp_path / "data").mkdir()
    (tmp_path / "data/model_trees.parquet").symlink_to(
        tables_dir / "model_trees.parquet"
    )
    prices = create_df(
        spark,
        "spot_prices",
        [(offset, hour(offset), offset % 25) for offset in range(-2000, 70)],
    )
    prices.write.parquet(str(tmp_path / "data/spot_prices.parquet"))
    sparse = make_meter_readings(spark, range(20, 22), range(-9000, 0, 100))
    inactive = make_meter_readings(spark, range(30, 31), range(-2000, -1000))
    folders = [str(tmp_path / name) for name in ("data", "state", "out")]
    append_readings(
        make_meter_readings(spark, range(10), range(-9000, 0))
        .union(sparse)
        .union(inactive),
        folders,
    )
    return folders


def append_readings(readings, folders):
    readings.write.parquet(f"{folders[0]}/meter_readings.parquet", mode="append")


def assert_equals_full_forecast(forecast, data_dir, run_at):
    inputs = Inputs(forecast.sparkSession, data_dir)
    received_readings = inputs.readings.where(
        col("received_at") <= time_literal(run_at)
    )
    expected = HourlyHistory.from_readings(
        received_readings, prices=inputs.prices
    ).forecast(inputs.stored_model(HOURLY))
    assert_same_rows(
        forecast.drop("run_at", "hours_behind"), expected.drop("origin_at")
    )


def test_incremental_runs_read_only_new_files_and_keep_state_bounded(spark, folders):
    first_forecast = routine.daily_forecast_run(spark, *folders, hour(0)).toArrow()
    late_rows = [
        (*ids, offset and hour(offset), value, hour(received))
        for *ids, offset, value, received in LATE_READINGS
    ]
    append_readings(
        make_meter_readings(spark, range(10), range(48)).union(
            create_df(spark, "meter_readings", late_rows)
        ),
        folders,
    )
    for run_at in (hour(24), hour(48)):
        with measured(spark) as metrics:
            forecast = routine.daily_forecast_run(spark, *folders, run_at)
        assert metrics.rows_read < 9000
        assert_equals_full_forecast(forecast, folders[0], run_at)

    hours_behind = dict(
        to_sorted_tuples(forecast.where("step = 1"), "group_id", "hours_behind")
    )
    assert [hours_behind[group] for group in (1, 20, 30, 40)] == [0, 147, 1048, 5047]
    state_sizes = (
        Table(spark, f"{folders[1]}/recent_hours")
        .read()
        .selectExpr("size(hours)")
        .distinct()
    )
    assert to_sorted_tuples(state_sizes) == [(1,), (90,), (91,), (HOURLY.depth,)]
    assert_same_rows(
        routine.daily_forecast_run(spark, *folders, hour(0)), first_forecast
    )
    with pytest.raises(ValueError, match="cannot be made up for"):
        routine.daily_forecast_run(spark, *folders, hour(12))


def test_crash_before_either_commit_does_not_double_count_or_skip_runs(
    spark, folders, monkeypatch
):
    create_json = filesystem.create_json

    def crash_before_commit(table, run_at):
        def failing_create_json(session, path, document):
            create_json(session, path, 1 / 0 if f"/{table}/" in path else document)

        with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
            patched.setattr(filesystem, "create_json", failing_create_json)
            routine.daily_forecast_run(spark, *folders, run_at)

    assert routine.daily_forecast_run(spark, *folders, hour(-9500)).isEmpty()
    crash_before_commit("recent_hours", hour(-24))
    crash_before_commit("forecast_runs", hour(-24))
    routine.daily_forecast_run(spark, *folders, hour(0))
    published = Table(spark, f"{folders[2]}/forecast_runs").read()
    assert to_sorted_tuples(published.groupBy("run_at").count()) == [
        (hour(-24), 13 * 48),
        (hour(0), 13 * 48),
    ]
    assert_equals_full_forecast(
        routine.daily_forecast_run(spark, *folders, hour(-24)), folders[0], hour(-24)
    )


def test_corrected_run_state_matches_latest_hours_of_full_corrected_panel(
    spark, folders
):
    corrections = [
        (correction_id, hour(issued), group, offset and hour(offset), value)
        for correction_id, issued, group, offset, value in RESTATEMENTS
    ]
    create_df(spark, "panel_corrections", corrections).write.parquet(
        f"{folders[0]}/panel_corrections.parquet"
    )
    late_rows = [
        (*ids, offset and hour(offset), value, hour(received))
        for *ids, offset, value, received in LATE_READINGS
    ]
    append_readings(
        make_meter_readings(spark, range(10), range(24)).union(
            create_df(spark, "meter_readings", late_rows)
        ),
        folders,
    )
    inputs = Inputs(spark, folders[0])
    for run_hour, effective_rows in EFFECTIVE_RESTATEMENTS.items():
        with measured(spark) as metrics:
            forecast = routine.corrected_daily_run(spark, *folders, hour(run_hour))
        restated = create_df(
            spark,
            PANEL_SCHEMA,
            [(group, hour(offset), value) for group, offset, value in effective_rows],
        )
        raw_panel = build_panel(
            inputs.readings.where(col("received_at") <= time_literal(hour(run_hour)))
        )
        corrected_panel = raw_panel.join(restated, PANEL_KEY, "anti").unionByName(
            restated
        )
        state = (
            Table(spark, f"{folders[1]}/recent_hours")
            .read()
            .select("group_id", inline("hours"))
        )
        assert_same_rows(
            state.select(corrected_panel.columns),
            get_latest_rows(corrected_panel, HOURLY.depth).drop("age"),
        )

    assert metrics.rows_read < 9000
    expected = (
        HourlyHistory(rows=corrected_panel, prices=inputs.prices)
        .stored()
        .forecast(inputs.stored_model(HOURLY))
    )
    assert_same_rows(
        forecast.drop("run_at", "hours_behind"), expected.drop("origin_at")
    )
    assert_same_rows(routine.corrected_daily_run(spark, *folders, hour(24)), forecast)
    with pytest.raises(ValueError, match="folders of their own"):
        routine.daily_forecast_run(spark, *folders, hour(48))
