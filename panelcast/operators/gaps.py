"""Detect and interpolate time series gaps, which make a 24-row lag differ from a 24-hour lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    last,
    lit,
    sequence,
    when,
)

from panelcast.functions.clock import add_hours, hours_between
from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.panel import series_window, with_position

MAX_INTERPOLATION_HOURS = 24


def find_gaps(panel: DataFrame) -> DataFrame:
    """Return one row per run of null or absent hours between two non-null values of a group."""
    window = series_window()
    timestamp = col("measured_at")
    lagged_df = (
        with_position(panel)
        .where(col("consumption").isNotNull())
        .withColumns(
            {
                "earlier": lag(timestamp).over(window),
                "earlier_position": lag("position").over(window),
            }
        )
    )
    gap_hours = hours_between(col("earlier"), timestamp) - 1
    null_hours = col("position") - col("earlier_position") - 1
    return lagged_df.where(gap_hours > 0).select(
        "group_id",
        add_hours(col("earlier"), 1).alias("gap_start"),
        add_hours(timestamp, -1).alias("gap_end"),
        gap_hours.alias("gap_hours"),
        null_hours.alias("null_hours"),
        (gap_hours - null_hours).alias("absent_hours"),
    )


def interpolate_gaps(
    panel: DataFrame, max_gap_hours: int = MAX_INTERPOLATION_HOURS
) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap_hours`` hours, inserting rows for absent hours.

    Each row looks up the nearest non-null value on either side and emits the absent hours just before it,
    so this needs one sorted pass and no join. ``state`` marks each row as measured, added, filled or missing.
    """
    window = series_window()
    timestamp = col("measured_at")
    value = col("consumption")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    bounds_df = panel.withColumn(
        "valued_at", when(value.isNotNull(), timestamp)
    ).withColumns(
        {
            "absent_before": hours_between(lag(timestamp).over(window), timestamp) - 1,
            "from_time": last("valued_at", ignorenulls=True).over(preceding_window),
            "from_value": last(value, ignorenulls=True).over(preceding_window),
            "to_time": coalesce(
                "valued_at", expr("lead(valued_at) IGNORE NULLS").over(window)
            ),
            "to_value": coalesce(
                value, expr("lead(consumption) IGNORE NULLS").over(window)
            ),
        }
    )
    span_hours = hours_between(col("from_time"), col("to_time"))
    is_short_gap = span_hours - 1 <= max_gap_hours
    hours_back = explode(
        sequence(when(is_short_gap, col("absent_before")).otherwise(0), lit(0))
    )
    hourly_df = bounds_df.withColumn("back", hours_back).withColumn(
        "measured_at", add_hours(timestamp, -col("back"))
    )

    value_delta = col("to_value") - col("from_value")
    interpolated = (
        col("from_value")
        + value_delta * hours_between(col("from_time"), timestamp) / span_hours
    )
    is_measured = (col("back") == 0) & value.isNotNull()
    state = (
        when(is_measured, "measured")
        .when(col("back") > 0, "added")
        .when(is_short_gap, "filled")
    )
    return hourly_df.select(
        "group_id",
        "measured_at",
        when(is_measured, value)
        .when(is_short_gap, snap_to_zero(interpolated))
        .alias("consumption"),
        state.otherwise("missing").alias("state"),
    )
