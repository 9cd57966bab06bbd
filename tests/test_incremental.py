"""Merges and streams must produce the same table regardless of batching, batch order or interruptions."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelcast.feature_sets import HOURLY
from panelcast.operators.forecast_log import (
    SERVING_KEY,
    deduplicate_forecasts,
    merge_into_serving,
    read_serving_forecasts,
)
from panelcast.plans import (
    features_sql,
    maintenance,
    maintenance_sql,
    streams,
    streams_sql,
)
from panelcast.plans.context import Inputs
from panelcast.sources.table import Table
from panelcast.streaming import feeds, readings
from tests import datasets
from tests.builders import create_df
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


def test_forecast_merge_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    serving_table = Table(spark, str(tmp_path), SERVING_KEY)
    log = sorted(
        datasets.forecast_log(), key=lambda row: (row[2], row[0]), reverse=True
    )
    for batch in (log[:300], log[300:4000], log[200:], log[:400]):
        merge_into_serving(serving_table, create_df(spark, "forecast_log", batch))
    assert_same_rows(
        read_serving_forecasts(serving_table),
        run_sql(maintenance_sql.LATEST_FORECASTS, odd_tables),
    )


def test_correction_rewrites_only_affected_feature_rows(spark, tmp_path):
    correction = (1, datasets.END, 1, datetime(2024, 9, 10), 3.0)
    data_dir = datasets.write_tables(
        tmp_path, **datasets.odd_tables() | {"panel_corrections": [correction]}
    )
    maintenance.hourly_features_refresh(spark, data_dir, str(tmp_path / "out"))
    _, change_set = sorted(tmp_path.glob("out/corrected_hourly_features/version=*"))
    assert to_sorted_tuples(
        spark.read.parquet(str(change_set)).groupBy("group_id").count()
    ) == [(1, 1 + HOURLY.depth)]


LIVE_TABLES = {
    readings.LivePanel: (lambda inputs: [inputs.prices], streams_sql.FINAL_PANEL),
    readings.LiveMonthlyTotals: (lambda inputs: [], streams_sql.FINAL_MONTHLY_TOTALS),
    readings.LiveHourlyFeatures: (
        lambda inputs: [inputs.prices],
        features_sql.HOURLY_FEATURES,
    ),
    readings.LiveNextHourForecast: (
        lambda inputs: [inputs.prices, inputs.stored_model(HOURLY)],
        streams_sql.NEXT_HOUR_PREDICTIONS,
    ),
    readings.LiveForecastError: (
        lambda inputs: [
            deduplicate_forecasts(
                inputs.table("forecast_log").where("grain = 'hourly'")
            )
        ],
        streams_sql.HOURLY_RUN_ERRORS,
    ),
}


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_stream_recovers_from_mid_batch_failure_without_data_loss_or_duplicates(
    spark, odd_tables, tmp_path, monkeypatch, kind
):
    get_static_inputs, reference_sql = LIVE_TABLES[kind]
    (inbox := tmp_path / "inbox").mkdir()

    def ingest_file(name, rows, failing_method=None):
        pq.write_table(
            datasets.make_arrow_table("meter_readings", rows), inbox / f"{name}.parquet"
        )
        live = kind(
            spark, str(tmp_path / "live"), *get_static_inputs(Inputs(spark, odd_tables))
        )
        if failing_method:
            monkeypatch.setattr(
                getattr(live, failing_method[0]),
                failing_method[1],
                lambda *_, **__: 1 / 0,
            )
        feeds.start_streaming_query(
            feeds.reading_stream(spark, str(inbox), batch_size=1), live
        ).awaitTermination()
        return live.table.read()

    rows = sorted(datasets.meter_readings(), key=lambda row: row[-1])
    late_rows = set(random.Random(2).sample(rows, 400))
    on_time_rows = [row for row in rows if row not in late_rows]
    ingest_file("first", on_time_rows[:4000])
    with pytest.raises(StreamingQueryException):
        ingest_file(
            "second", on_time_rows[4000:7000], failing_method=("table", "upsert")
        )
    with pytest.raises(StreamingQueryException):
        ingest_file("third", on_time_rows[7000:], failing_method=("log", "append"))
    assert_same_rows(
        ingest_file("late and resent", [*late_rows, *rows[::50]]),
        run_sql(reference_sql, odd_tables),
    )


def test_running_stream_is_up_to_date_after_each_file(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    live = readings.LiveMonthlyTotals(spark, str(tmp_path / "live"))
    query = feeds.start_streaming_query(
        feeds.reading_stream(spark, str(inbox), batch_size=10),
        live,
        interval="100 milliseconds",
    )
    try:
        for file_index, (reading_id, value, expected_total) in enumerate(
            [(1, 2.0, 2.0), (1, 2.0, 2.0), (2, 0.5, 2.5)]
        ):
            reading = (reading_id, 7, 1, datasets.END, value, datasets.END)
            pq.write_table(
                datasets.make_arrow_table("meter_readings", [reading]),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(inbox / f"{file_index}.parquet")
            for _ in range(
                2
            ):  # The first call may return based on a file listing taken just before the upload.
                query.processAllAvailable()
            assert to_sorted_tuples(
                live.table.read(), "group_id", "month_consumption"
            ) == [(7, expected_total)]
    finally:
        query.stop()


def test_stream_reads_feed_in_place_in_micro_batches_and_can_switch_source(
    spark, odd_tables, tmp_path
):
    Inputs(spark, odd_tables).readings.repartition(6).write.parquet(
        str(tmp_path / "feed")
    )
    for _ in range(2):
        totals_df = streams.stream_monthly_totals(
            spark, str(tmp_path), str(tmp_path), str(tmp_path / "feed")
        )
    assert_same_rows(totals_df, run_sql(streams_sql.FINAL_MONTHLY_TOTALS, odd_tables))
    assert (
        len(list(tmp_path.glob("live_monthly_totals/version=*")))
        == streams.REPLAY_BATCHES
    )
    assert not (tmp_path / "live_monthly_totals/inbox").exists()
    assert_same_rows(
        streams.stream_monthly_totals(spark, odd_tables, str(tmp_path)), totals_df
    )


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (streams.stream_panel, streams_sql.FINAL_PANEL),
        (streams.stream_monthly_totals, streams_sql.FINAL_MONTHLY_TOTALS),
        (streams.stream_hourly_features, features_sql.HOURLY_FEATURES),
        (streams.stream_next_hour_forecast, streams_sql.NEXT_HOUR_PREDICTIONS),
        (streams.stream_forecast_error, streams_sql.HOURLY_RUN_ERRORS),
    ],
    ids=["panel", "totals", "features", "next hour", "errors"],
)
def test_stream_resumes_on_new_source_files_with_broadcasts_disabled(
    spark, odd_tables, tmp_path, monkeypatch, no_broadcasts, job, definition
):
    monkeypatch.setattr(streams, "REPLAY_BATCHES", 1)
    for name in ("spot_prices", "model_trees", "forecast_log"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_tables}/{name}.parquet")
    (source_dir := tmp_path / "meter_readings.parquet").mkdir()
    for parts in ([0], [1, 2]):
        for part in parts:
            rows = datasets.meter_readings()[part::3]
            pq.write_table(
                datasets.make_arrow_table("meter_readings", rows),
                source_dir / f"{part}.parquet",
            )
        result_df = job(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(definition, odd_tables))
    (inbox,) = tmp_path.glob("out/*/inbox")
    assert spark.read.parquet(str(inbox)).count() == len(datasets.meter_readings())


def test_batch_preserves_recent_history_of_other_groups(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables)
    live = readings.LiveNextHourForecast(
        spark, str(tmp_path), inputs.prices, inputs.stored_model(HOURLY)
    )
    for condition in (
        "true",
        "group_id = 4",
        "group_id = 6 AND month(measured_at) = 9",
    ):
        live.apply(inputs.readings.where(condition))
    assert to_sorted_tuples(
        live.recent.table.read().where("group_id = 6").selectExpr("size(hours)")
    ) == [(HOURLY.depth,)]
    assert_same_rows(
        live.table.read(), run_sql(streams_sql.NEXT_HOUR_PREDICTIONS, odd_tables)
    )


@pytest.mark.parametrize(
    ("kind", "rewritten"),
    [
        (readings.LivePanel, 1),
        (readings.LiveMonthlyTotals, 1),
        (readings.LiveHourlyFeatures, 1 + HOURLY.depth),
    ],
)
def test_single_reading_rewrites_only_affected_rows(
    spark, odd_tables, tmp_path, kind, rewritten
):
    inputs = Inputs(spark, odd_tables)
    live = kind(spark, str(tmp_path), *LIVE_TABLES[kind][0](inputs))
    live.apply(inputs.readings)
    live.apply(
        create_df(
            spark,
            "meter_readings",
            [(-1, 1, 1, datetime(2024, 9, 3), 3.0, datasets.END)],
        )
    )
    assert spark.read.parquet(str(max(tmp_path.glob("version=*")))).count() == rewritten


def test_file_is_reingested_only_when_rewritten_and_not_double_counted(spark, tmp_path):
    rows = sorted(set(datasets.meter_readings()), key=lambda row: row[0])[:300]
    for file_rows in (rows[:200], rows, None):
        if file_rows:
            data_dir = datasets.write_tables(
                tmp_path / "data", meter_readings=file_rows
            )
        totals_df = streams.stream_monthly_totals(spark, data_dir, str(tmp_path))
    assert_same_rows(totals_df, run_sql(streams_sql.FINAL_MONTHLY_TOTALS, data_dir))
    assert (
        spark.read.parquet(str(tmp_path / "live_monthly_totals/inbox")).count()
        == 200 + 300
    )
