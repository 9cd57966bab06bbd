"""Expand forecast origins into horizon steps and add the features known in advance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from panelcast.functions.calendar import monthly_calendar_features
from panelcast.functions.clock import add_hours, month_start, time_literal
from panelcast.operators.prices import with_prices

HOURS_PER_DAY = 24


def create_origins_df(spark: SparkSession, origins: Sequence[datetime]) -> DataFrame:
    """Create a DataFrame with the given origins in an ``origin_at`` column."""
    timestamps = array(*map(time_literal, origins)).cast("array<timestamp_ntz>")
    return spark.tvf.explode(timestamps).toDF("origin_at")


def _explode_steps(num_steps: int) -> Column:
    if num_steps < 1:
        raise ValueError("A horizon needs at least one step")
    return explode(sequence(lit(1), lit(num_steps)))


def expand_hourly_horizon(df: DataFrame, num_steps: int) -> DataFrame:
    """Expand each row into the hours after its ``origin_at``, adding ``step`` and ``measured_at``."""
    steps_df = df.withColumn("step", _explode_steps(num_steps))
    return steps_df.withColumn("measured_at", add_hours(col("origin_at"), col("step")))


def expand_monthly_horizon(df: DataFrame, num_steps: int) -> DataFrame:
    """Expand each row into the months after its ``origin_at`` month, adding the month start and calendar features."""
    start = month_start(col("origin_at"), col("step"))
    return df.withColumn("step", _explode_steps(num_steps)).withColumns(
        {**monthly_calendar_features(start), "measured_at": start}
    )


def with_prices_or_day_before(hours: DataFrame, prices: DataFrame) -> DataFrame:
    """Join prices to ``expand_hourly_horizon`` output, filling missing ones from the same hour a day earlier.

    The lookback goes one day at a time and ends with the first candidate at or before the origin.
    """
    days_back = explode(sequence(lit(0), ceil(col("step") / HOURS_PER_DAY).cast("int")))
    candidates_df = hours.select(
        struct(*hours.columns).alias("hour"), days_back.alias("days_back")
    )
    lookup_timestamp = add_hours(
        col("hour.measured_at"), -HOURS_PER_DAY * col("days_back")
    )
    latest_price = min_by(
        "eur_per_mwh", when(col("eur_per_mwh").isNotNull(), col("days_back"))
    )
    priced_df = with_prices(
        candidates_df.withColumn("measured_at", lookup_timestamp), prices
    )
    return (
        priced_df.groupBy("hour")
        .agg(latest_price.alias("eur_per_mwh"))
        .select("hour.*", "eur_per_mwh")
    )
