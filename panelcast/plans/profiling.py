"""Jobs that profile the readings before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, lpad

from panelcast.operators import profiles, quality, sketches
from panelcast.operators.gaps import find_gaps
from panelcast.operators.prices import with_prices
from panelcast.operators.ranking import exact_median
from panelcast.plans.context import Inputs

MONTHLY_PERCENTILES = (5, 25, 50, 75, 95)
MONTHLY_RANK_ERROR = 0.0005


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the panel's row count, group count, time range, and forecast origin hour and month."""
    return profiles.describe_panel(Inputs(spark, data_dir).panel)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the groups and report each one's history length and whether it covers the longest lags.

    ``hours_behind`` is the time between a group's last reading and the panel's, so a large value means
    that its forecast starts from stale lags.
    """
    return profiles.describe_series(Inputs(spark, data_dir).readings)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps within each series, counting null values and absent hourly rows separately.

    Null values only cause missing features. Absent rows also shift every lag that spans them.
    """
    return find_gaps(Inputs(spark, data_dir).panel)


def reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's maximum delay and counts of duplicates, null timestamps, and missing and negative values."""
    return quality.summarize_reading_quality(Inputs(spark, data_dir).readings)


def stuck_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that repeat the same non-zero value for six hours or more, which group totals would mask."""
    return quality.find_stuck_intervals(Inputs(spark, data_dir).readings)


def global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the count of monthly totals and their exact median, which is used to impute missing lags."""
    totals = Inputs(spark, data_dir).monthly.rows
    median = lit(exact_median(totals, "month_consumption")).cast("double")
    return totals.agg(count("*").alias("totals"), median.alias("median_consumption"))


def monthly_spot_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of hourly consumption at spot prices, per group and month.

    Monthly meter readings cannot be priced by the hour and are excluded. Hours without a price are
    counted, but add nothing to the cost.
    """
    inputs = Inputs(spark, data_dir)
    return profiles.spot_cost(with_prices(inputs.panel, inputs.prices))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's mean, median and peak consumption for every hour of the week.

    This is the weekly seasonality the model can learn from the calendar features. Monday is day 0.
    """
    return profiles.weekly_pattern(Inputs(spark, data_dir).panel)


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the monthly totals, per year and overall."""
    estimates = sketches.approx_percentiles(
        "month_consumption", MONTHLY_PERCENTILES, MONTHLY_RANK_ERROR
    )
    period = coalesce(
        lpad(col("year").cast("string"), 4, "0"), lit(sketches.ALL_PERIODS)
    )
    totals = Inputs(spark, data_dir).totals
    period_stats = totals.rollup("year").agg(
        count("*").alias("totals"), estimates.alias("estimates")
    )
    percentiles = sketches.explode_percentiles(
        period_stats, "estimates", MONTHLY_PERCENTILES
    )
    return percentiles.select(period.alias("period"), "percent", "totals", "estimate")


def approx_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of groups, meters and panel rows from the raw readings, without shuffling them."""
    return sketches.estimate_feed_size(Inputs(spark, data_dir).readings)
