"""File streams of readings and workbooks, and the streaming query that applies them to a live table."""

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from panelcast.sources.files import FILE_SCHEMA, with_file_name
from panelcast.sources.filesystem import temporary_scope
from panelcast.sources.schemas import get_schema_ddl
from panelcast.sources.table import Table
from panelcast.sources.workbooks import assign_workbook_ids

# By default, Spark ignores new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


class LiveTable(Protocol):
    """A persisted table with an idempotent ``apply`` method that updates it from a micro-batch."""

    table: Table

    def apply(self, batch: DataFrame) -> None: ...


def _file_stream(spark: SparkSession, schema: str, batch_size: int) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=batch_size, maxFileAge=_MAX_FILE_AGE
    )


def reading_stream(spark: SparkSession, folder: str, batch_size: int) -> DataFrame:
    """Stream meter readings from a folder of Parquet files, up to ``batch_size`` files per micro-batch."""
    return _file_stream(spark, get_schema_ddl("meter_readings"), batch_size).parquet(
        folder
    )


def workbook_stream(spark: SparkSession, folder: str, batch_size: int) -> DataFrame:
    """Stream workbooks from a folder, up to ``batch_size`` files per micro-batch."""
    source_files = (
        _file_stream(spark, FILE_SCHEMA, batch_size).format("binaryFile").load(folder)
    )
    return assign_workbook_ids(with_file_name(source_files))


def files_per_batch(spark: SparkSession, folder: str, num_batches: int) -> int:
    """Return the batch size needed to process a folder's current files in about ``num_batches`` micro-batches."""
    return max(
        1, math.ceil(spark.read.format("binaryFile").load(folder).count() / num_batches)
    )


def start_streaming_query(
    stream: DataFrame,
    live_table: LiveTable,
    interval: str | None = None,
    feed: str = "feed",
) -> StreamingQuery:
    """Start a query that updates a live table until it has caught up, or indefinitely if ``interval`` is set.

    The checkpoint is stored with the table under the name ``feed``, so a restarted query resumes where
    it stopped. Use a different ``feed`` name when switching the table to another source.
    Scratch tables are deleted after each micro-batch, so they do not accumulate in long-running queries.
    """

    def apply_batch(batch: DataFrame, _: int) -> None:
        with temporary_scope():
            live_table.apply(batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(apply_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{live_table.table.path}/_progress/{feed}"
    ).start()


def process_available_data(
    stream: DataFrame, live_table: LiveTable, feed: str = "feed"
) -> DataFrame:
    """Process all available data and return the live table's rows, which are empty if no data has ever arrived."""
    start_streaming_query(stream, live_table, feed=feed).awaitTermination()
    if not live_table.table.exists():
        live_table.apply(stream.sparkSession.createDataFrame([], stream.schema))
    return live_table.table.read()
