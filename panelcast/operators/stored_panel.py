"""Bucketed panels with stored statistics, so downstream jobs avoid shuffles and scans for size or time range."""

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from panelcast.functions.clock import month_index
from panelcast.operators.corrections import correctable, effective_corrections
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import PANEL_KEY, distinct_groups, with_position
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.table import Table

logger = logging.getLogger(__name__)

_PROFILE_TYPES = {
    "panel_rows": "bigint",
    "missing_values": "bigint",
    "group_count": "bigint",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "last_ym_index": "int",
}


def _profile_columns(
    rows: Column, missing: Column, groups: Column, first: Column, last: Column
) -> list[Column]:
    stats = (
        rows,
        missing,
        groups,
        first.cast("string"),
        last.cast("string"),
        month_index(last),
    )
    return [stat.alias(name) for name, stat in zip(_PROFILE_TYPES, stats)]


def _profile_aggregates(groups: Column) -> list[Column]:
    null_count = count_if(col("consumption").isNull())
    return _profile_columns(
        count("*"), null_count, groups, F.min("measured_at"), F.max("measured_at")
    )


class _ProfiledPanel:
    table: Table
    priced: bool

    def profile(self) -> DataFrame:
        """Return the ``describe_panel`` statistics from table metadata, without reading any data files."""
        columns = (stat.alias(name) for name, stat in self._figures().items())
        return self.table.spark.range(1, numPartitions=1).select(*columns)

    def history(self, **fields: Any) -> HourlyHistory:
        """Return the panel as a history whose windows run within buckets and whose origin comes from the profile."""
        df = self.table.read()
        last_time = self.table.properties()["profile"]["last_time"]
        known_end = df, last_time and datetime.fromisoformat(last_time)
        return HourlyHistory(rows=df, priced=self.priced, known_end=known_end, **fields)

    def _figures(self) -> dict[str, Column]:
        stats = self.table.properties()["profile"]
        return {
            name: lit(stats[name]).cast(data_type)
            for name, data_type in _PROFILE_TYPES.items()
        }


class StoredPanel(_ProfiledPanel):
    """A panel with prices that is bucketed by group, sorted by time within each group, and profiled on write."""

    priced = True

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketSpec = BucketSpec()
    ):
        self.table = Table(spark, path, PANEL_KEY, buckets=buckets)

    def write(self, priced_df: DataFrame) -> DataFrame:
        """Overwrite the panel with rows that include ``eur_per_mwh``, and return them with a ``position`` column."""
        df = with_position(self.table.buckets.align(priced_df))
        stored_df = self.table.replace(
            df, *_profile_aggregates(groups=count_if(col("position") == 1))
        )
        logger.info(
            "profile of %s: %s", self.table.path, self.table.property("profile")
        )
        return stored_df


class CorrectedPanel(_ProfiledPanel):
    """A bucketed panel that upserts corrections and updates its profile incrementally from the changed rows.

    The statistics are committed atomically with those rows, so they stay consistent after an interruption or a
    replayed batch. A registry records which merge added each group, to detect new groups without a panel scan.
    """

    priced = False

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketSpec = BucketSpec()
    ):
        self.table = Table(
            spark, f"{path}/rows", PANEL_KEY, buckets=buckets, day_of="measured_at"
        )
        self._register = Table(spark, f"{path}/groups", ["group_id"], buckets=buckets)

    def write(self, panel: DataFrame, **properties: Any) -> None:
        """Reinitialize from an uncorrected panel. ``properties`` are stored last, once it is ready for merges."""
        stored_df = self.table.replace(
            correctable(panel), *_profile_aggregates(groups=lit(None).cast("bigint"))
        )
        self._register.replace(
            distinct_groups(stored_df).withColumn("merge_no", lit(0)),
            count("*").alias("added"),
        )
        profile = {
            **self.table.property("profile"),
            "group_count": self._register.property("profile")["added"],
        }
        self.table.annotate(profile=profile, merges=0, **properties)

    def correct(self, corrections: DataFrame) -> None:
        """Upsert with ``merge_corrections`` semantics, reading only the affected days and shuffling no stored rows."""
        merge_no = self.table.properties()["merges"] + 1
        old_stats = self._figures()
        timestamp = col("measured_at")
        is_new = col("stored").isNull()
        was_missing = ~is_new & col("stored.consumption").isNull()
        profile = _profile_columns(
            rows=old_stats["panel_rows"] + count_if(is_new),
            missing=old_stats["missing_values"]
            + count_if(col("consumption").isNull())
            - count_if(was_missing),
            groups=old_stats["group_count"]
            + self._enrol(distinct_groups(corrections), merge_no),
            first=least(old_stats["first_time"], F.min(timestamp)),
            last=greatest(old_stats["last_time"], F.max(timestamp)),
        )
        self.table.upsert(
            effective_corrections(self.table, corrections),
            profile=profile,
            merges=merge_no,
        )

    def _enrol(self, groups: DataFrame, merge_no: int) -> int:
        """Register new groups and return their count, deleting stale entries left by an incomplete merge."""
        incoming_df = self._register.aligned(groups).withColumn("is_named", lit(True))
        joined_df = (
            self._register.read()
            .join(incoming_df, "group_id", "full")
            .fillna({"merge_no": merge_no})
        )
        pending_df = joined_df.where(col("merge_no") == merge_no)
        self._register.upsert(
            pending_df, col("is_named").isNull(), [count("is_named").alias("added")]
        )
        return self._register.property("profile")["added"]
