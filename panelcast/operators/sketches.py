"""Approximate aggregations using fixed-size, mergeable sketches, for when exact ranks or counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    substring,
    xxhash64,
)

from panelcast.functions.clock import month_start
from panelcast.operators.panel import drop_null_timestamps

ALL_PERIODS = "all"

# With 2**14 registers, HyperLogLog distinct counts have a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14


def approx_percentiles(
    column: Column | str, percents: Sequence[int], rank_error: float
) -> Column:
    """Build an aggregate that estimates each percentile with a relative rank error of at most ``rank_error``."""
    return percentile_approx(
        column, [percent / 100 for percent in percents], round(1 / rank_error)
    )


def explode_percentiles(
    df: DataFrame, estimates_col: str, percents: Sequence[int]
) -> DataFrame:
    """Explode the array from ``approx_percentiles`` into one (``percent``, ``estimate``) row per element."""
    by_percent = map_from_arrays(lit(list(percents)), estimates_col)
    return df.select("*", explode(by_percent).alias("percent", "estimate")).drop(
        estimates_col
    )


def estimate_feed_size(readings: DataFrame) -> DataFrame:
    """Profile the feed per month and overall in a single scan.

    Raw row counts and time ranges are exact. Group, meter and panel row counts are approximate.
    """
    distinct_cols = {
        "group_count": col("group_id"),
        "meter_count": col("meter_id"),
        "panel_rows": xxhash64("group_id", "measured_at"),
    }
    by_month = drop_null_timestamps(readings).groupBy(
        month_start(col("measured_at")).alias("month")
    )
    monthly_stats = by_month.agg(
        count("*").alias("raw_rows"),
        F.min("measured_at").alias("first_time"),
        F.max("measured_at").alias("last_time"),
        *(
            hll_sketch_agg(column, _HLL_PRECISION_BITS).alias(name)
            for name, column in distinct_cols.items()
        ),
    )
    period_stats = monthly_stats.rollup("month").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_cols
        ),
    )
    period = coalesce(substring(col("month").cast("string"), 1, 7), lit(ALL_PERIODS))
    return period_stats.select(period.alias("period"), *period_stats.columns[1:])
