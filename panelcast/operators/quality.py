"""Data quality checks for raw feed issues that aggregation hides, and reconciliation of two panels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    least,
    lit,
    struct,
    when,
)

from panelcast.functions.clock import hours_between
from panelcast.functions.numbers import nan_to_null
from panelcast.operators.grain import with_grain
from panelcast.operators.panel import (
    MONTH_KEY,
    PANEL_KEY,
    deduplicate_readings,
    with_month_index,
)

MIN_STUCK_HOURS = 6


def summarize_reading_quality(readings: DataFrame) -> DataFrame:
    """Return per-group counts of distinct, resent and invalid readings, and the maximum arrival delay."""
    value = nan_to_null("consumption")
    timestamp = col("measured_at")
    counts_df = readings.groupBy(
        "reading_id", *PANEL_KEY, "consumption", "received_at"
    ).count()
    return counts_df.groupBy("group_id").agg(
        count("*").alias("readings"),
        F.sum(col("count") - 1).alias("resent_rows"),
        count_if(timestamp.isNull()).alias("missing_times"),
        count_if(value.isNull()).alias("missing_values"),
        count_if(value < 0).alias("negative_values"),
        F.max(hours_between(timestamp, col("received_at"))).alias(
            "longest_delay_hours"
        ),
    )


def find_stuck_intervals(
    readings: DataFrame, min_hours: int = MIN_STUCK_HOURS
) -> DataFrame:
    """Return one row per run of consecutive hours in which a meter reports the same non-zero value."""
    meter_key = ["group_id", "meter_id"]
    timestamp = col("measured_at")
    value = col("consumption")
    hourly_df = (
        deduplicate_readings(readings)
        .groupBy(*meter_key, timestamp)
        .agg(F.sum(value).alias("consumption"))
    )
    window = Window.partitionBy(meter_key).orderBy(timestamp)
    is_repeat = (lag(value).over(window) == value) & (
        hours_between(lag(timestamp).over(window), timestamp) == 1
    )
    return (
        hourly_df.where(value != 0)
        .withColumn("opens_at", when(is_repeat, None).otherwise(timestamp))
        .withColumn("first_time", F.max("opens_at").over(window))
        .where(col("opens_at").isNull())
        .groupBy(*meter_key, "first_time")
        .agg(
            F.max(timestamp).alias("last_time"),
            (count("*") + 1).alias("hours"),
            F.max(value).alias("consumption"),
        )
        .where(col("hours") >= min_hours)
    )


def reconcile(reported_df: DataFrame, metered_df: DataFrame) -> DataFrame:
    """Compare both panels' totals over the same number of hours, per group and month with a reported value.

    If either side has a monthly reading, the ``basis`` is month and the monthly totals are compared; the
    side that covers more hours is prorated to match the other. Otherwise the basis is hour, and only
    hours that are non-null on both sides are included. Totals are null where nothing can be compared.
    """

    def prepare_side(panel: DataFrame, alias: str) -> DataFrame:
        non_null_df = with_grain(panel).dropna(subset=["consumption"])
        return non_null_df.select(
            *PANEL_KEY,
            struct("consumption", "is_monthly", "covered_hours").alias(alias)
        )

    sides = reported, metered = col("reported"), col("metered")
    in_both = reported.isNotNull() & metered.isNotNull()
    has_monthly = count_if(reported["is_monthly"] | metered["is_monthly"]) > 0
    min_covered_hours = least(
        *(coalesce(F.sum(side["covered_hours"]), lit(0)) for side in sides)
    )
    compared_hours = when(has_monthly, min_covered_hours).otherwise(count_if(in_both))

    def compute_total(side: Column) -> Column:
        prorated = F.sum(side["consumption"]) * when(
            compared_hours > 0, compared_hours / F.sum(side["covered_hours"])
        )
        return when(has_monthly, prorated).otherwise(
            F.sum(when(in_both, side["consumption"]))
        )

    joined_df = prepare_side(reported_df, "reported").join(
        prepare_side(metered_df, "metered"), PANEL_KEY, "full"
    )
    return (
        with_month_index(joined_df)
        .groupBy(MONTH_KEY)
        .agg(
            when(has_monthly, "month").otherwise("hour").alias("basis"),
            F.sum(reported["covered_hours"]).alias("reported_hours"),
            compared_hours.alias("compared_hours"),
            compute_total(reported).alias("reported_total"),
            compute_total(metered).alias("metered_total"),
        )
        .dropna(subset=["reported_hours"])
        .withColumn("difference", col("reported_total") - col("metered_total"))
    )
