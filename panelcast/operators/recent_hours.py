"""Maintain each group's latest panel rows, which are all a forecast needs regardless of history length.

Readings never remove hours, so an hour evicted from a group's retention window never re-enters it. Late
readings for evicted hours can be ignored, while readings for retained or newer hours are added to the stored sums.
"""

from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    sort_array,
    struct,
    when,
)

from panelcast.feature_sets import HOURLY, FeatureSet
from panelcast.operators.corrections import winning_corrections
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import PANEL_KEY, get_latest_rows
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.table import Table

# Most groups get readings in every update, so superseded row versions would soon outgrow the live data.
_MAX_CHANGE_SETS = 3


class _TrimmedHistory(HourlyHistory):
    def since(self, start: datetime | None) -> Self:
        return self


class RecentHours:
    """A table with one row per group, whose ``hours`` array is capped at the longest lag of ``features``."""

    _HOUR_FIELDS = ("measured_at", "consumption")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        features: FeatureSet = HOURLY,
        buckets: BucketSpec = BucketSpec(),
    ):
        self.features = features
        self.table = Table(
            spark, path, ["group_id"], buckets=buckets, max_change_sets=_MAX_CHANGE_SETS
        )
        if (
            stored_depth := self.table.property("depth", features.depth)
        ) < features.depth:
            raise ValueError(
                f"{path} keeps {stored_depth} hours per group, but the features reach back {features.depth}"
            )

    def add(self, sums_df: DataFrame, **properties: Any) -> None:
        """Merge in per-group hourly sums of readings not added before, updating ``properties`` in the same upsert."""
        joined_df = self.table.with_stored(self._newest(self.table.aligned(sums_df)))
        hourly_df = joined_df.select(
            "group_id", inline(coalesce(concat("hours", "stored.hours"), "hours"))
        )
        self.table.upsert(
            self._newest(self._merge(hourly_df)),
            depth=self.features.depth,
            **properties,
        )

    def history(
        self, prices: DataFrame, groups_df: DataFrame | None = None
    ) -> HourlyHistory:
        """Return the retained history of all or selected groups. Its forecasts match those of the full history."""
        panel = self.table.read(groups_df).select("group_id", inline("hours"))
        return _TrimmedHistory(rows=panel, prices=prices, features=self.features)

    def last_times(self) -> DataFrame:
        """Return each group's latest timestamp as ``last_time``."""
        return self.table.read().select("group_id", "last_time")

    def _merge(self, hourly_df: DataFrame) -> DataFrame:
        return hourly_df.groupBy(PANEL_KEY).agg(
            F.sum("consumption").alias("consumption")
        )

    def _newest(self, panel: DataFrame) -> DataFrame:
        sorted_hours = sort_array(collect_list(struct(*self._HOUR_FIELDS)))
        grouped = get_latest_rows(panel, self.features.depth).groupBy("group_id")
        return grouped.agg(
            F.max("measured_at").alias("last_time"), sorted_hours.alias("hours")
        )


class CorrectedRecentHours(RecentHours):
    """Recent hours in which a correction overrides an hour's summed readings, including any that arrive later.

    Corrections never remove an hour either: a null correction leaves a row with a null value. Each retained
    hour stores its active correction, so the most recently issued one applies regardless of arrival order.
    """

    _HOUR_FIELDS = ("measured_at", "consumption", "issued_at", "correction_id")

    def with_corrections(self, sums_df: DataFrame, corrections: DataFrame) -> DataFrame:
        """Merge new sums and corrections into one row per group and hour, for ``add`` to write in a single upsert."""
        changes_df = sums_df.unionByName(
            winning_corrections(corrections), allowMissingColumns=True
        )
        return self._merge(self.table.aligned(changes_df))

    def _merge(self, hourly_df: DataFrame) -> DataFrame:
        correction = when(
            col("correction_id").isNotNull(),
            struct("issued_at", "correction_id", "consumption"),
        )
        merged_df = hourly_df.groupBy(PANEL_KEY).agg(
            F.sum("consumption").alias("total"), F.max(correction).alias("last")
        )
        value = when(col("last").isNull(), col("total")).otherwise(
            col("last.consumption")
        )
        return merged_df.select(
            *PANEL_KEY,
            value.alias("consumption"),
            "last.issued_at",
            "last.correction_id",
        )
