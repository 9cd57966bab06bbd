"""Lag and rolling features as window functions. Offsets are measured in rows, not elapsed time."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    expr,
    lit,
    row_number,
    spark_partition_id,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from panelcast.feature_sets import HOUR_CALENDAR, FeatureSet, Lag, Rolling
from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.panel import series_window

# Arithmetic on more lags than this would generate a method too large for the JVM to compile.
_MAX_LAGGED_ROWS = 24


def lag_columns(
    lags: Sequence[Lag], order: WindowSpec | None = None
) -> dict[str, Column]:
    """Build the lag feature columns. Pass ``order`` if the series or time columns have non-default names."""
    order = order or series_window()
    return {lag.name: F.lag(lag.source, lag.rows).over(order) for lag in lags}


def lead_by_hours(source_col: str, hours: int) -> Column:
    """Return the group's value exactly ``hours`` hours after each row, or null if no such row exists."""
    bound = f"INTERVAL {hours} HOURS FOLLOWING"
    frame = (
        f"PARTITION BY group_id ORDER BY measured_at RANGE BETWEEN {bound} AND {bound}"
    )
    return expr(f"max(`{source_col}`) OVER ({frame})") if hours else F.col(source_col)


def rolling_columns(
    rolling: Rolling, order: WindowSpec | None = None
) -> dict[str, Column]:
    """Build the count, mean and sample standard deviation of preceding values; the last two need ``min_values``."""
    frame = (order or series_window()).rowsBetween(-rolling.rows, -1)
    count = F.count(rolling.source).over(frame)
    has_min_values = count >= rolling.min_values
    return {
        rolling.count: count.cast("int"),
        rolling.mean: when(has_min_values, avg(rolling.source).over(frame)),
        rolling.std: when(has_min_values, stddev_samp(rolling.source).over(frame)),
    }


def with_history_features(
    panel: DataFrame, features: FeatureSet, order: WindowSpec | None = None
) -> DataFrame:
    """Add every lag and rolling feature in one pass over each series.

    Spark re-aggregates a sliding window frame for every row, so short frames are faster to compute from lags.
    """
    order = order or series_window()
    columns = lag_columns(features.lags, order)
    short_rollings = [
        rolling for rolling in features.rollings if rolling.rows <= _MAX_LAGGED_ROWS
    ]
    for rolling in features.rollings:
        columns |= (_frame_columns if rolling in short_rollings else rolling_columns)(
            rolling, order
        )
    df = panel.withColumns(columns)
    for rolling in short_rollings:
        df = _summarise_frame(df, rolling)
    stat_names = [
        name for rolling in features.rollings for name in (rolling.mean, rolling.std)
    ]
    return df.withColumns({name: snap_to_zero(F.col(name)) for name in stat_names})


def _frame_lags(rolling: Rolling) -> list[Lag]:
    return [
        Lag(f"_{rolling.prefix}_{offset}", rolling.source, offset)
        for offset in range(rolling.rows, 0, -1)
    ]


def _frame_columns(rolling: Rolling, order: WindowSpec) -> dict[str, Column]:
    """Build one lag column per row of the window frame, plus the frame's non-null count."""
    count = count_between(F.col(rolling.source), order, -rolling.rows, -1)
    return lag_columns(_frame_lags(rolling), order) | {rolling.count: count.cast("int")}


def _summarise_frame(df: DataFrame, rolling: Rolling) -> DataFrame:
    """Replace the lag columns from ``_frame_columns`` with their mean and sample standard deviation."""
    lag_names = [lag.name for lag in _frame_lags(rolling)]
    count = F.col(rolling.count)
    mean = F.col(rolling.mean)
    stddev = F.col(rolling.std)
    total = expr(" + ".join(f"coalesce(`{name}`, 0D)" for name in lag_names))
    centred = {
        name: expr(f"coalesce(`{name}`, `{rolling.mean}`) - `{rolling.mean}`")
        for name in lag_names
    }
    sum_of_squares = expr(" + ".join(f"`{name}` * `{name}`" for name in lag_names))
    # Identical values differ from their mean only by floating-point rounding error.
    is_constant = (
        try_divide(stddev, F.abs(mean)) < rolling.rows * sys.float_info.epsilon
    )
    # spark_partition_id() blocks predicate pushdown, which would inline all this arithmetic into the filter.
    has_min_values = (count >= max(rolling.min_values, 1)) & (spark_partition_id() >= 0)
    stats = {rolling.mean: mean, rolling.std: when(is_constant, 0.0).otherwise(stddev)}
    return (
        df.withColumn(rolling.mean, coalesce(try_divide(total, count), lit(0.0)))
        .withColumns(centred)
        .withColumn(rolling.std, sqrt(try_divide(sum_of_squares, count - 1)))
        .drop(*lag_names)
        .withColumns(
            {name: when(has_min_values, value) for name, value in stats.items()}
        )
    )


def count_between(col: Column, order: WindowSpec, start: int, end: int) -> Column:
    """Count non-null values at row offsets ``start`` through ``end``, at a cost independent of the frame size."""
    to_end, before_start = (
        F.count(col).over(order.rowsBetween(Window.unboundedPreceding, n))
        for n in (end, start - 1)
    )
    return to_end - before_start


def next_row_features(features: FeatureSet) -> list[Column]:
    """Build aggregates over the output of ``get_latest_rows`` that compute the features of a series' next row."""
    age = F.col("age")
    columns = [
        F.max(when(age == lag.rows, F.col(lag.source))).alias(lag.name)
        for lag in features.lags
    ]
    for rolling in features.rollings:
        value = when(age <= rolling.rows, F.col(rolling.source))
        has_min_values = F.count(value) >= rolling.min_values
        stats = {rolling.mean: avg(value), rolling.std: stddev_samp(value)}
        columns += [
            when(has_min_values, snap_to_zero(stat)).alias(name)
            for name, stat in stats.items()
        ]
    return columns


def any_missing(column_names: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the named columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in column_names) or "false")


def is_incomplete(features: FeatureSet) -> Column:
    """Return a predicate for rows that are unusable for training because the target or a feature is null.

    Calendar features are non-null whenever ``measured_at`` is, so the filter checks it instead of computing them.
    """
    return any_missing(
        [
            features.target,
            *("measured_at" if n in HOUR_CALENDAR else n for n in features.names),
        ]
    )


def feature_columns(features: FeatureSet) -> list[str]:
    """Return the column names of a feature table: key, target and features."""
    return list(
        dict.fromkeys(["group_id", "measured_at", features.target, *features.names])
    )


def feature_vector(features: FeatureSet) -> Column:
    """Assemble the features into an array of doubles, in the model's feature order."""
    return array(*(F.col(name).cast("double") for name in features.names))


def fill_missing_lags(
    df: DataFrame, lags: Sequence[Lag], default: float | None
) -> DataFrame:
    """Fill each null lag from its fallback column, or ``default`` if it has none; ``filled_lags`` counts the nulls."""
    df = df.withColumn(
        "filled_lags", sum(F.col(lag.name).isNull().cast("int") for lag in lags)
    )
    for lag in lags:
        df = df.withColumn(lag.name, coalesce(lag.name, lag.fallback or lit(default)))
    return df


def count_incomplete_rows(panel: DataFrame, features: FeatureSet) -> DataFrame:
    """Count the rows excluded from hourly training per group, attributing each to the first matching reason."""
    reasons = {
        "warm_up": row_number().over(series_window()) <= features.depth,
        "no_target": any_missing([features.target]),
        "no_lag": any_missing([lag.name for lag in features.lags_of(features.target)]),
        "no_rolling": any_missing([rolling.mean for rolling in features.rollings]),
        "no_price": any_missing(
            ["eur_per_mwh", *(lag.name for lag in features.lags_of("eur_per_mwh"))]
        ),
        "complete": lit(True),
    }
    first_reason = coalesce(
        *(when(condition, code) for code, condition in enumerate(reasons.values()))
    )
    counts = [
        count_if(F.col("reason") == code).alias(name)
        for code, name in enumerate(reasons)
    ]
    classified_df = with_history_features(panel, features).withColumn(
        "reason", first_reason
    )
    return classified_df.groupBy("group_id").agg(
        F.count("*").alias("panel_rows"), *counts
    )
