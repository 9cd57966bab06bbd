"""Streaming jobs that ingest readings or workbooks and return the final state of the live table.

With ``feed_dir``, readings are streamed directly from a directory that receives new Parquet files. Otherwise,
the stored readings are replayed: each file is copied once, split into smaller files, to the table's inbox
directory. A job restarted with the same ``output_dir`` resumes after its last completed micro-batch. To process
a directory continuously, pass its stream and the live table to ``streaming.feeds.start_streaming_query``.
"""

import math
from collections.abc import Callable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.feature_sets import HOURLY
from panelcast.operators.forecast_log import deduplicate_forecasts
from panelcast.plans.context import Inputs, Outputs
from panelcast.sources.arrivals import ArrivalLedger
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.filesystem import qualify_path
from panelcast.sources.workbooks import unpack_workbooks
from panelcast.streaming import feeds, readings
from panelcast.streaming.readings import LiveReadings
from panelcast.streaming.workbooks import LiveWorkbookPanel

REPLAY_BATCHES = 3


def _copy_readings_to_inbox(inputs: Inputs, path: str) -> str:
    """Copy new reading files to the inbox and return its path. An interrupted run may copy them twice."""
    spark, inbox_dir = inputs.spark, f"{path}/inbox"
    ledger = ArrivalLedger(spark, inputs.path("meter_readings"), f"{path}/delivered")
    if (new_readings_df := ledger.unseen()) is not None:
        target_num_files = REPLAY_BATCHES * spark.sparkContext.defaultParallelism
        writer = new_readings_df.write.option(
            "maxRecordsPerFile", math.ceil(new_readings_df.count() / target_num_files)
        )
        writer.parquet(inbox_dir, mode="append", compression="zstd")
        ledger.record(new_readings_df)
    return inbox_dir


def _feed_name(spark: SparkSession, folder: str) -> str:
    return sha256(qualify_path(spark, folder).encode()).hexdigest()[:16]


def _stream_readings(
    inputs: Inputs,
    feed_dir: str | None,
    open_table: Callable[[BucketSpec], LiveReadings],
) -> DataFrame:
    spark = inputs.spark
    live_table = open_table(
        BucketSpec.for_folder(spark, feed_dir or inputs.path("meter_readings"))
    )
    source_dir = feed_dir or _copy_readings_to_inbox(inputs, live_table.table.path)
    stream_df = feeds.reading_stream(
        spark, source_dir, feeds.files_per_batch(spark, source_dir, REPLAY_BATCHES)
    )
    return feeds.process_available_data(
        stream_df, live_table, _feed_name(spark, source_dir)
    )


def stream_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the priced panel from a stream of readings, handling late and duplicate records."""
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_panel")
    return _stream_readings(
        inputs,
        feed_dir,
        partial(readings.LivePanel, spark, path, inputs.broadcast_prices),
    )


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each group's month-to-date consumption from a stream of readings."""
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_monthly_totals")
    return _stream_readings(
        inputs, feed_dir, partial(readings.LiveMonthlyTotals, spark, path)
    )


def stream_hourly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the hourly feature table from a stream of readings.

    A late reading upserts an hour, so the following 168 rows are updated, inserted or deleted.
    """
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_hourly_features")
    open_table = partial(
        readings.LiveHourlyFeatures, spark, path, inputs.broadcast_prices
    )
    return _stream_readings(inputs, feed_dir, open_table)


def stream_next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Update each group's next-hour prediction as its readings arrive."""
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_next_hour_forecast")
    open_table = partial(
        readings.LiveNextHourForecast,
        spark,
        path,
        inputs.broadcast_prices,
        inputs.stored_model(HOURLY),
    )
    return _stream_readings(inputs, feed_dir, open_table)


def stream_forecast_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
) -> DataFrame:
    """Track each logged hourly forecast's error per group as the actual readings arrive.

    Errors use each group's hourly totals, so a late reading updates the hour's actual and the run's error.
    """
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_forecast_error")
    forecasts_df = deduplicate_forecasts(
        inputs.table("forecast_log").where(col("grain") == HOURLY.grain)
    )
    return _stream_readings(
        inputs, feed_dir, partial(readings.LiveForecastError, spark, path, forecasts_df)
    )


def stream_workbook_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Merge each new workbook in a directory into the stored long-format readings.

    The latest delivery takes precedence regardless of arrival order. Rejected workbooks are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    path = Outputs(spark, output_dir).path("live_workbook_panel")
    source_dir = workbook_dir or unpack_workbooks(
        inputs.table("workbooks"), f"{path}/inbox"
    )
    live_table = LiveWorkbookPanel(
        spark, path, BucketSpec.for_folder(spark, source_dir)
    )
    stream_df = feeds.workbook_stream(
        spark, source_dir, feeds.files_per_batch(spark, source_dir, REPLAY_BATCHES)
    )
    panel_df = feeds.process_available_data(
        stream_df, live_table, _feed_name(spark, source_dir)
    )
    live_table.set_aside_empty_files(source_dir)
    return panel_df
