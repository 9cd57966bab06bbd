"""A common training and forecasting interface for hourly and monthly history."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelcast.feature_sets import HOURLY, MONTHLY, FeatureSet
from panelcast.functions.calendar import hourly_calendar_features
from panelcast.functions.clock import (
    add_hours,
    month_start,
    datetime_month_start,
    time_literal,
)
from panelcast.models.ensemble import TreeEnsemble
from panelcast.operators.features import (
    feature_columns,
    is_incomplete,
    next_row_features,
    with_history_features,
)
from panelcast.operators.horizon import (
    expand_hourly_horizon,
    expand_monthly_horizon,
    create_origins_df,
    with_prices_or_day_before,
)
from panelcast.operators.panel import (
    build_panel,
    get_max_timestamp,
    get_latest_rows,
    trim_history,
)
from panelcast.operators.prices import with_prices
from panelcast.operators.ranking import exact_median
from panelcast.operators.recursion import forecast_recursively, build_lag_buffers
from panelcast.operators.splits import (
    HOURLY_CUTOFF,
    month_index_cutoff,
    split_at,
    validation_rows,
)
from panelcast.sources.scratch import materialize


@dataclass(frozen=True, kw_only=True)
class History(ABC):
    """``rows`` holds one row per group and timestamp; ``constants`` names its static per-group features."""

    rows: DataFrame
    features: FeatureSet
    constants: tuple[str, ...] = ()
    # A DataFrame and its known max timestamp, to avoid a scan. Valid only while that DataFrame is ``rows``.
    known_end: tuple[DataFrame | None, datetime | None] = (None, None)

    @abstractmethod
    def validation_start(self) -> datetime | None:
        """Return the first timestamp held out from training."""

    @abstractmethod
    def horizon(self, origins: Sequence[datetime]) -> DataFrame:
        """Return one row per origin and step, with the features shared by all groups."""

    @abstractmethod
    def _time_of_step(self, origin: Column, step: Column) -> Column:
        """Return the timestamp ``step`` periods after ``origin``."""

    @abstractmethod
    def _steps_before(self, timestamp: datetime, steps: int) -> datetime:
        """Shift ``timestamp`` back by ``steps`` periods."""

    def _missing_lag(self, origin: datetime | None) -> float:
        """Return the fill value for a missing first lag when forecasting; NaN leaves it missing."""
        return math.nan

    def stored(self) -> Self:
        """Materialize the history for jobs that read it repeatedly."""
        return replace(self, rows=materialize(self.rows))

    def until(self, origin: datetime | None) -> Self:
        """Return the history up to and including ``origin``."""
        return replace(
            self, rows=self.rows.where(col("measured_at") <= time_literal(origin))
        )

    def origins(self, steps_back: Sequence[int] = (0,)) -> list[datetime]:
        """Return the origins ``steps_back`` periods before the global max timestamp; empty if there are no rows."""
        cached_df, cached_end = self.known_end
        max_timestamp = (
            cached_end if cached_df is self.rows else get_max_timestamp(self.rows)
        )
        return (
            [self._steps_before(max_timestamp, steps) for steps in steps_back]
            if max_timestamp
            else []
        )

    def rows_after(self, origins: Sequence[datetime]) -> DataFrame:
        """Return the actuals that fall within the forecast horizon of any origin."""
        timestamp = col("measured_at")
        in_horizon = lit(False)
        for origin in map(time_literal, origins):
            in_horizon |= (timestamp > origin) & (
                timestamp <= self._time_of_step(origin, lit(self.features.horizon))
            )
        return self.rows.where(in_horizon)

    def with_features(self) -> DataFrame:
        """Add the feature columns, keeping rows with missing features."""
        return with_history_features(self.rows, self.features)

    def feature_table(self, *extra_cols: str) -> DataFrame:
        """Return complete feature rows with any ``extra_cols``. Lags are computed before rows are dropped."""
        complete_df = self.with_features().where(~is_incomplete(self.features))
        return complete_df.select(*feature_columns(self.features), *extra_cols)

    def split_table(self) -> DataFrame:
        """Return the feature table with a ``split`` column. Validation lags come from actuals."""
        return self.feature_table().withColumn(
            "split", split_at(self.validation_start())
        )

    def stored_split_table(self) -> DataFrame:
        """Materialize ``split_table`` for jobs that read it repeatedly."""
        return materialize(self.split_table())

    def before_validation(self) -> Self:
        """Return the history needed for the training split; all of it if the cutoff depends on where it ends."""
        return self

    def validation_table(self) -> DataFrame:
        """Return the validation rows of ``split_table``."""
        return validation_rows(self.split_table())

    def trails(self, origins: Sequence[datetime]) -> DataFrame:
        """Build the lag buffer needed to forecast each group from each origin."""
        return build_lag_buffers(self.rows, origins, self.features, self.constants)

    def forecast(
        self, model: TreeEnsemble, origins: Sequence[datetime] | None = None
    ) -> DataFrame:
        """Forecast every group recursively from each origin, by default the end of the history.

        Returns ``(origin_at, group_id, step, measured_at, <target>)``. Nothing measured after an
        origin affects its predictions.
        """
        origins = self.origins() if origins is None else sorted(set(origins))
        missing_lag = self._missing_lag(min(origins, default=None))
        predictions_df = forecast_recursively(
            self.trails(origins), self.horizon(origins), model, missing_lag
        )
        timestamp = self._time_of_step(col("origin_at"), col("step")).alias(
            "measured_at"
        )
        return predictions_df.select(
            "origin_at", "group_id", "step", timestamp, self.features.target
        )


@dataclass(frozen=True, kw_only=True)
class HourlyHistory(History):
    """An hourly panel with prices. With ``fill_prices``, missing future prices fall back to the previous day's.

    With ``priced``, rows keep their own ``eur_per_mwh``, which skips the join and preserves their partitioning.
    Feature rows are sorted within each partition by the ``sorted_by`` columns, which must be constant per group.
    """

    prices: DataFrame
    features: FeatureSet = HOURLY
    cutoff: datetime = HOURLY_CUTOFF
    fill_prices: bool = False
    priced: bool = False
    sorted_by: tuple[str, ...] = ()
    # The raw readings and the panel built from them. Valid only while that panel is ``rows``.
    _built_from: tuple[DataFrame, DataFrame] | tuple[None, None] = (None, None)

    @classmethod
    def from_readings(cls, readings: DataFrame, **kwargs: Any) -> Self:
        """Build a history from raw readings, so that ``since`` can filter out old ones before aggregation."""
        panel = build_panel(readings)
        return cls(rows=panel, _built_from=(readings, panel), **kwargs)

    def validation_start(self) -> datetime:
        return self.cutoff

    def horizon(self, origins: Sequence[datetime]) -> DataFrame:
        horizon_df = expand_hourly_horizon(
            create_origins_df(self.rows.sparkSession, origins), self.features.horizon
        )
        priced_df = (with_prices_or_day_before if self.fill_prices else with_prices)(
            horizon_df, self.prices
        )
        return priced_df.withColumns(hourly_calendar_features(col("measured_at")))

    def _time_of_step(self, origin: Column, step: Column) -> Column:
        return add_hours(origin, step)

    def _steps_before(self, timestamp: datetime, steps: int) -> datetime:
        return timestamp - timedelta(hours=steps)

    def _with_past_prices(self, df: DataFrame) -> DataFrame:
        return df if self.priced else with_prices(df, self.prices)

    def with_features(self) -> DataFrame:
        window = Window.partitionBy(*self.sorted_by, "group_id").orderBy("measured_at")
        features_df = with_history_features(
            self._with_past_prices(self.rows), self.features, window
        )
        return features_df.withColumns(hourly_calendar_features(col("measured_at")))

    def since(self, start: datetime | None) -> Self:
        """Trim the history to the rows needed for features and forecasts from ``start`` onward."""
        readings, panel = self._built_from
        if panel is self.rows:
            return replace(
                self,
                rows=build_panel(trim_history(readings, start, self.features.depth)),
            )
        return replace(
            self,
            rows=trim_history(self.rows, start, self.features.depth, is_panel=True),
        )

    def stored_split_table(self) -> DataFrame:
        """Materialize ``split_table`` except for timestamp-derived columns, which are cheaper to recompute on read."""
        split_df = self.split_table()
        derived_cols = hourly_calendar_features(col("measured_at")) | {
            "split": split_at(self.cutoff)
        }
        return (
            materialize(split_df.drop(*derived_cols))
            .withColumns(derived_cols)
            .select(split_df.columns)
        )

    def before_validation(self) -> Self:
        return replace(
            self, rows=self.rows.where(col("measured_at") < time_literal(self.cutoff))
        )

    def validation_table(self) -> DataFrame:
        return validation_rows(self.since(self.cutoff).split_table())

    def trails(self, origins: Sequence[datetime]) -> DataFrame:
        trimmed_df = self.since(min(origins, default=None)).rows
        return build_lag_buffers(
            self._with_past_prices(trimmed_df), origins, self.features, self.constants
        )

    def next_hour_features(self, origin: datetime | None = None) -> DataFrame:
        """Return each group's features for the hour after ``origin``, by default after the group's latest row."""
        history_df = self._with_past_prices(
            self.since(origin).until(origin).rows if origin else self.rows
        )
        next_hour = add_hours(
            time_literal(origin) if origin else F.max("measured_at"), 1
        )
        return (
            get_latest_rows(history_df, self.features.depth)
            .groupBy("group_id", *self.constants)
            .agg(next_hour.alias("measured_at"), *next_row_features(self.features))
            .transform(with_prices, self.prices)
            .withColumns(hourly_calendar_features(col("measured_at")))
            .select(
                [
                    name
                    for name in feature_columns(self.features)
                    if name != self.features.target
                ]
            )
        )


@dataclass(frozen=True, kw_only=True)
class MonthlyHistory(History):
    """A history of monthly totals, as produced by ``sum_by_month``."""

    features: FeatureSet = MONTHLY

    def validation_start(self) -> datetime | None:
        return month_index_cutoff(get_max_timestamp(self.feature_table()))

    def horizon(self, origins: Sequence[datetime]) -> DataFrame:
        return expand_monthly_horizon(
            create_origins_df(self.rows.sparkSession, origins), self.features.horizon
        )

    def _time_of_step(self, origin: Column, step: Column) -> Column:
        return month_start(origin, step)

    def _steps_before(self, timestamp: datetime, steps: int) -> datetime:
        return datetime_month_start(timestamp, -steps)

    def _missing_lag(self, origin: datetime | None) -> float:
        """Impute with the median of all totals up to ``origin``. Not needed for totals from ``sum_by_month``."""
        is_complete = self.rows.where(col(self.features.target).isNull()).isEmpty()
        median = (
            None
            if is_complete
            else exact_median(self.until(origin).rows, self.features.target)
        )
        return math.nan if median is None else median
