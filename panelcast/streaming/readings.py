"""Tables updated incrementally from a stream of late, duplicate and out-of-order readings.

``buckets`` sets the initial bucketing of a new table; the bucket count increases if the table outgrows it.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    getbit,
    greatest,
    hour,
    lit,
    when,
)

from panelcast.feature_sets import HOURLY
from panelcast.functions.metrics import mean_absolute_error
from panelcast.functions.numbers import single_bit
from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.scoring import prediction
from panelcast.operators.corrections import refresh_feature_table
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import (
    MONTH_KEY,
    PANEL_KEY,
    collect_days,
    get_null_timestamp_rows,
    with_month_index,
)
from panelcast.operators.prices import with_prices
from panelcast.operators.recent_hours import RecentHours
from panelcast.session import run_concurrently
from panelcast.sources.buckets import BucketSpec, allow_subset_bucket_joins
from panelcast.sources.scratch import materialize, create_scratch_folder
from panelcast.sources.table import Table
from panelcast.streaming.log import (
    DAY_KEY,
    ReadingLog,
    plus,
    update_running_aggregates,
    with_day,
)


class LiveReadings(ABC):
    """Base class for tables updated incrementally from a reading log."""

    def __init__(self, table: Table):
        self.table = table
        self.log = ReadingLog(table.spark, f"{table.path}/readings", table.buckets)

    def apply(self, batch_df: DataFrame) -> None:
        self.log.append(batch_df)
        self._catch_up()

    @abstractmethod
    def _catch_up(self) -> None:
        """Apply unprocessed log entries to the table."""

    def _inner_table(
        self, name: str, key: list[str], day_of: str | None = None
    ) -> Table:
        path = f"{self.table.path}/{name}"
        return Table(
            self.table.spark,
            path,
            key,
            buckets=self.table.buckets,
            day_of=day_of,
            compression="zstd",
        )

    def _sum_hours(self, panel: Table, prices: DataFrame | None = None) -> None:
        aggregates = {
            "consumption": (F.sum("consumption"), plus),
            "readings": (count("*"), plus),
            "last_received_at": (F.max("received_at"), greatest),
        }
        for readings_df, checkpoint in self.log.unseen_by(panel):
            hourly_df = update_running_aggregates(panel, readings_df, aggregates)
            if prices is not None:
                hourly_df = with_prices(hourly_df, prices).select(
                    *hourly_df.columns, "eur_per_mwh"
                )
            panel.upsert(hourly_df, **checkpoint)


class LivePanel(LiveReadings):
    """The hourly panel joined with prices, including each hour's reading count and latest arrival time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prices: DataFrame,
        buckets: BucketSpec = BucketSpec(),
    ):
        super().__init__(
            Table(
                spark,
                path,
                PANEL_KEY,
                buckets=buckets,
                day_of="measured_at",
                compression="zstd",
            )
        )
        self.prices = prices
        self.rejected = Table(spark, f"{path}/rejected_readings", ["reading_id"])

    def apply(self, batch_df: DataFrame) -> None:
        merge = super().apply
        run_concurrently(
            self.table.spark,
            lambda: merge(batch_df),
            lambda: self.rejected.upsert(get_null_timestamp_rows(batch_df).distinct()),
        )

    def _catch_up(self) -> None:
        self._sum_hours(self.table, self.prices)


class LiveMonthlyTotals(LiveReadings):
    """Month-to-date consumption per group; a late reading counts in the month it was measured."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketSpec = BucketSpec()
    ):
        super().__init__(Table(spark, path, MONTH_KEY, buckets=buckets))

    def _catch_up(self) -> None:
        aggregates = {
            "month_consumption": (coalesce(F.sum("consumption"), lit(0.0)), plus),
            "readings": (count("*"), plus),
            "last_time": (F.max("measured_at"), greatest),
        }
        for readings_df, checkpoint in self.log.unseen_by(self.table):
            self.table.upsert(
                update_running_aggregates(
                    self.table, with_month_index(readings_df), aggregates
                ),
                **checkpoint,
            )


class LiveHourlyFeatures(LiveReadings):
    """The hourly feature table; a late reading updates, inserts or deletes the rows that depend on it.

    A bitmap of the hours present is also stored per group and day, to determine which days a change can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prices: DataFrame,
        buckets: BucketSpec = BucketSpec(),
    ):
        super().__init__(
            Table(spark, path, PANEL_KEY, buckets=buckets, compression="zstd")
        )
        self.prices = prices
        self.panel = self._inner_table("panel", PANEL_KEY, day_of="measured_at")
        self.calendar = self._inner_table("calendar", DAY_KEY)

    def _catch_up(self) -> None:
        run_concurrently(
            self.table.spark,
            lambda: self._sum_hours(self.panel, self.prices),
            self._mark_hours,
        )
        for readings_df, checkpoint in self.log.unseen_by(self.table):
            with allow_subset_bucket_joins(self.table.spark):
                required_days_df = materialize(self._days_in_reach(readings_df))
            panel_df = with_day(
                self.panel.read(
                    days=required_days_df.agg(collect_set("day")).first()[0]
                )
            )
            panel_df = panel_df.join(
                self.panel.aligned(required_days_df).hint("shuffle_hash"), DAY_KEY
            )
            history = HourlyHistory(rows=panel_df, prices=self.prices, priced=True)
            refresh_feature_table(
                self.table,
                history,
                getbit("new_hours", hour("measured_at")) == 1,
                **checkpoint,
            )

    def _mark_hours(self) -> None:
        aggregates = {
            "hours": (
                _hour_bitmap(),
                lambda new, stored: coalesce(new.bitwiseOR(stored), new),
            )
        }
        for readings_df, checkpoint in self.log.unseen_by(self.calendar):
            self.calendar.upsert(
                update_running_aggregates(self.calendar, readings_df, aggregates),
                **checkpoint,
            )

    def _days_in_reach(self, readings_df: DataFrame) -> DataFrame:
        """Return each group's days that have a row within the maximum lag of a day with new readings.

        ``new_hours`` is a bitmap of the day's hours that received new readings.
        """
        changed_days_df = readings_df.groupBy(DAY_KEY).agg(
            _hour_bitmap().alias("new_hours"), lit(True).alias("touched")
        )
        asc_window = Window.partitionBy("group_id").orderBy("day")
        desc_window = Window.partitionBy("group_id").orderBy(desc("day"))
        first_row_num = col("last") - bit_count("hours") + 1
        last_row_num = col("last")
        is_in_lookback = (
            F.min(when(col("touched"), first_row_num)).over(desc_window) - HOURLY.depth
            <= last_row_num
        )
        depends_on_change = (
            F.max(when(col("touched"), last_row_num)).over(asc_window) + HOURLY.depth
            >= first_row_num
        )
        return (
            self.calendar.read(readings_df.select("group_id"))
            .join(self.calendar.aligned(changed_days_df), DAY_KEY, "left")
            .withColumn("last", F.sum(bit_count("hours")).over(asc_window))
            .withColumn("in_reach", is_in_lookback | depends_on_change)
            .where("in_reach")
            .select(*DAY_KEY, "new_hours")
        )


class LiveNextHourForecast(LiveReadings):
    """Each group's prediction for the hour after its own latest reading."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prices: DataFrame,
        model: TreeEnsemble,
        buckets: BucketSpec = BucketSpec(),
    ):
        super().__init__(Table(spark, path, ["group_id"], buckets=buckets))
        self.prices = prices
        self.prediction = prediction(model).alias("prediction")
        self.recent = RecentHours(
            spark, f"{path}/recent_hours", model.features, buckets
        )

    def _catch_up(self) -> None:
        for readings_df, checkpoint in self.log.unseen_by(self.recent.table):
            grouped_by_hour = self._on_newest_days(readings_df).groupBy(
                *PANEL_KEY, "day"
            )
            self.recent.add(
                grouped_by_hour.agg(F.sum("consumption").alias("consumption")).drop(
                    "day"
                ),
                **checkpoint,
            )
        for readings_df, checkpoint in self.log.unseen_by(self.table):
            history = self.recent.history(self.prices, readings_df.select("group_id"))
            self.table.upsert(
                history.next_hour_features().select(*PANEL_KEY, self.prediction),
                **checkpoint,
            )

    def _on_newest_days(self, readings_df: DataFrame) -> DataFrame:
        """Filter readings to each group's most recent days. Older days are beyond the maximum lag."""
        desc_window = Window.partitionBy("group_id").orderBy(desc("day"))
        hour_count = col("hours")
        daily_df = readings_df.groupBy(DAY_KEY).agg(
            bit_count(_hour_bitmap()).alias("hours")
        )
        cumulative_df = daily_df.withColumn(
            "later", F.sum(hour_count).over(desc_window) - hour_count
        )
        required_days_df = cumulative_df.where(
            col("later") < self.recent.features.depth
        ).select(DAY_KEY)
        return self.log.on_days(readings_df, required_days_df)


class LiveForecastError(LiveReadings):
    """Mean absolute error of hourly forecasts per origin and group, over the actuals received so far."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        forecasts_df: DataFrame,
        buckets: BucketSpec = BucketSpec(),
    ):
        super().__init__(Table(spark, path, ["origin_at", "group_id"], buckets=buckets))
        self.actuals = self._inner_table("actuals", PANEL_KEY, day_of="measured_at")
        self.forecasts = Table(
            spark, create_scratch_folder(spark), buckets=buckets, day_of="measured_at"
        )
        measured_at = col("measured_at")
        time_bounds = F.min(measured_at).cast("string").alias("first"), F.max(
            measured_at
        ).cast("string").alias("last")
        self.forecasts.replace(forecasts_df, *time_bounds)

    def apply(self, batch_df: DataFrame) -> None:
        time_bounds = (
            lit(bound).cast("timestamp_ntz")
            for bound in self.forecasts.property("profile").values()
        )
        super().apply(batch_df.where(col("measured_at").between(*time_bounds)))

    def _catch_up(self) -> None:
        self._sum_hours(self.actuals)
        for readings_df, checkpoint in self.log.unseen_by(self.table):
            affected_df = self.forecasts.read(
                readings_df.select(PANEL_KEY), collect_days(readings_df)
            )
            to_rescore_df = self.forecasts.read(affected_df.select(self.table.key))
            with allow_subset_bucket_joins(self.table.spark):
                actuals_df = self.actuals.read(days=collect_days(to_rescore_df)).dropna(
                    subset=["consumption"]
                )
            metrics_df = (
                self.actuals.aligned(to_rescore_df)
                .join(actuals_df, PANEL_KEY)
                .groupBy(self.table.key)
                .agg(
                    count("*").alias("scored_hours"),
                    mean_absolute_error(col("prediction"), col("consumption")).alias(
                        "mae"
                    ),
                    F.max("measured_at").alias("last_scored_at"),
                )
            )
            self.table.upsert(metrics_df, **checkpoint)


def _hour_bitmap() -> Column:
    """Aggregate one day's readings into a bitmap of the hours present."""
    return bit_or(single_bit(hour("measured_at")))
