"""Feature definitions for the hourly and monthly models.

Training computes these features with window functions, and forecasting computes them from a short
history buffer per group. Both use the definitions here, which prevents training/serving skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

HOUR_CALENDAR = (
    "hour",
    "dayofweek",
    "month",
    "year",
    "is_weekend",
    "hour_sin",
    "hour_cos",
)
MONTH_CALENDAR = ("year", "month", "ym_index")


@dataclass(frozen=True)
class Lag:
    """The value of ``source`` lagged by ``rows`` rows within a series.

    When forecasting, a missing value is filled from the earlier feature named by ``fallback``.
    """

    name: str
    source: str
    rows: int
    fallback: str | None = None


@dataclass(frozen=True)
class Rolling:
    """Rolling mean and sample standard deviation of ``source`` over preceding rows, excluding the current row."""

    prefix: str
    source: str
    rows: int
    min_values: int

    @property
    def count(self) -> str:
        return f"{self.prefix}_count"

    @property
    def mean(self) -> str:
        return f"{self.prefix}_mean"

    @property
    def std(self) -> str:
        return f"{self.prefix}_std"


@dataclass(frozen=True)
class FeatureSet:
    """The target column, ordered model features and default forecast horizon for a time grain."""

    grain: str
    target: str
    horizon: int
    names: tuple[str, ...]
    lags: tuple[Lag, ...]
    rollings: tuple[Rolling, ...] = ()

    @property
    def depth(self) -> int:
        """The maximum lookback, in rows, across all lag and rolling features."""
        return max(feature.rows for feature in self.lags + self.rollings)

    @property
    def sources(self) -> tuple[str, ...]:
        """The columns whose history is required, starting with the target."""
        return tuple(
            dict.fromkeys(
                [
                    self.target,
                    *(feature.source for feature in self.lags + self.rollings),
                ]
            )
        )

    def lags_of(self, source: str) -> list[Lag]:
        return [lag for lag in self.lags if lag.source == source]


def hourly_feature_set(
    lags: Sequence[int] = (1, 24, 168),
    price_lags: Sequence[int] = (1, 24),
    rolling_rows: int = 24,
    rolling_min_values: int = 12,
    horizon: int = 48,
) -> FeatureSet:
    """Build the hourly feature set: group id, calendar, consumption lags, rolling statistics, price and price lags."""
    target_lag_features = [
        Lag(f"lag_{offset}", "consumption", offset) for offset in lags
    ]
    price_lag_features = [
        Lag(f"price_lag_{offset}", "eur_per_mwh", offset) for offset in price_lags
    ]
    rolling = Rolling(
        f"rolling_{rolling_rows}h", "consumption", rolling_rows, rolling_min_values
    )
    names = (
        "group_id",
        *HOUR_CALENDAR,
        *(lag.name for lag in target_lag_features),
        rolling.mean,
        rolling.std,
        "eur_per_mwh",
        *(lag.name for lag in price_lag_features),
    )
    return FeatureSet(
        "hourly",
        "consumption",
        horizon,
        names,
        (*target_lag_features, *price_lag_features),
        (rolling,),
    )


def monthly_feature_set(lags: Sequence[int] = (1, 12), horizon: int = 12) -> FeatureSet:
    """Build the monthly feature set: group id, calendar and lagged totals. Short series fall back to the first lag."""
    first_lag = Lag(f"lag_{lags[0]}m", "month_consumption", lags[0])
    lag_features = (
        first_lag,
        *(
            Lag(f"lag_{offset}m", "month_consumption", offset, first_lag.name)
            for offset in lags[1:]
        ),
    )
    names = ("group_id", *MONTH_CALENDAR, *(lag.name for lag in lag_features))
    return FeatureSet("monthly", "month_consumption", horizon, names, lag_features)


# The 16 standard hourly features, in order: group_id, hour, dayofweek, month, year, is_weekend, hour_sin,
# hour_cos, lag_1, lag_24, lag_168, rolling_24h_mean, rolling_24h_std, eur_per_mwh, price_lag_1, price_lag_24.
HOURLY = hourly_feature_set()

# The 6 standard monthly features, in order: group_id, year, month, ym_index, lag_1m, lag_12m.
MONTHLY = monthly_feature_set()
