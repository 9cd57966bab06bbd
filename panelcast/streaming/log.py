"""Append-only log of deduplicated readings, and running aggregates computed incrementally from it."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from panelcast.functions.clock import epoch_day
from panelcast.operators.panel import PANEL_KEY, collect_days, deduplicate_readings
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.table import Table

DAY_KEY = ["group_id", "day"]

# An aggregate expression over new readings, and a function that merges its result with the nullable stored value.
RunningAggregate = tuple[Column, Callable[[Column, Column], Column]]


class ReadingLog:
    """Deduplicated log of timestamped readings. ``entry`` is the sequence number of the append that added a row.

    The log is bucketed by group and ``day``, which spreads large groups across buckets, co-locates duplicates, and
    allows hourly and daily aggregation without a shuffle. It is sorted by day. Each batch is deduplicated against
    only the days it contains, and only the batch is shuffled.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: BucketSpec):
        day_buckets = replace(buckets, columns=DAY_KEY)
        self.table = Table(
            spark, path, buckets=day_buckets, day_of="measured_at", compression="zstd"
        )

    def append(self, batch_df: DataFrame) -> None:
        """Deduplicate the batch and append the readings that are not already in the log."""
        dedup_key = ["day", "reading_id", *PANEL_KEY]
        incoming_df = with_day(batch_df).select(
            *dedup_key, "consumption", "received_at"
        )
        new_df = deduplicate_readings(self.table.aligned(incoming_df), "day")
        if last_entry := self.table.property("entries", 0):
            new_df = new_df.join(
                self._read(collect_days(batch_df)).hint("merge"), dedup_key, "anti"
            )
        self.table.append(
            new_df.withColumn("entry", lit(last_entry + 1)), entries=last_entry + 1
        )

    def unseen_by(self, consumer: Table) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """If ``consumer`` is behind, yield its unprocessed readings and the checkpoint properties to commit with them."""
        last_processed = consumer.property("log_entries", 0)
        last_entry = self.table.property("entries", 0)
        if last_processed < last_entry:
            yield self._read().where(col("entry") > last_processed), {
                "log_entries": last_entry
            }

    def on_days(self, readings_df: DataFrame, days_df: DataFrame) -> DataFrame:
        """Semi-join logged readings with ``days_df`` on group and day. Only ``days_df`` is shuffled."""
        keys_df = (
            self.table.aligned(days_df)
            if "day" in self.table.read().columns
            else days_df
        )
        return readings_df.join(keys_df.hint("shuffle_hash"), DAY_KEY, "semi")

    def _read(self, days: list[int] | None = None) -> DataFrame:
        """Read the log, optionally filtered to ``days``. Legacy logs bucketed by id lack ``day``, so it is derived."""
        df = self.table.read(days=days)
        return df if "day" in df.columns else with_day(df)


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_day(col("measured_at")))


def plus(new: Column, stored: Column) -> Column:
    """Return a null-safe sum, which is null only if both inputs are null."""
    return coalesce(new + stored, new, stored)


def update_running_aggregates(
    table: Table, readings_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return the merged aggregates to upsert into ``table``. The new readings must include its key columns."""
    # The hour determines the day, but Spark reuses the log's bucketing only if day is also a grouping column.
    extra_keys = ["day"] if "measured_at" in table.key else []
    agg_exprs = (expr.alias(name) for name, (expr, _) in aggregates.items())
    increments_df = (
        readings_df.groupBy(*table.key, *extra_keys).agg(*agg_exprs).drop(*extra_keys)
    )
    joined_df = table.with_stored(
        increments_df,
        collect_days(readings_df) if table.day_of and table.exists() else None,
    )
    merged_cols = (
        merge(col(name), col("stored")[name]).alias(name)
        for name, (_, merge) in aggregates.items()
    )
    return joined_df.select(*table.key, *merged_cols)
