"""Jobs that build, publish and inspect model features."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from panelcast.feature_sets import HOUR_CALENDAR, HOURLY, MONTHLY, FeatureSet
from panelcast.functions.calendar import hourly_calendar_features
from panelcast.functions.clock import month_index, month_start
from panelcast.functions.numbers import snap_to_zero
from panelcast.operators.features import (
    feature_vector,
    fill_missing_lags,
    count_incomplete_rows,
    lag_columns,
    rolling_columns,
)
from panelcast.operators.history import MonthlyHistory
from panelcast.operators.panel import PANEL_KEY, get_max_timestamp
from panelcast.operators.prices import with_prices
from panelcast.operators.profiles import describe_features
from panelcast.operators.ranking import exact_median
from panelcast.operators.sketches import approx_percentiles, explode_percentiles
from panelcast.operators.splits import (
    HOURLY_CUTOFF,
    calendar_cutoff,
    month_index_cutoff,
    split_at,
    training_rows,
)
from panelcast.plans.context import Inputs, Outputs
from panelcast.session import session_setting

FEATURE_PERCENTILES = range(1, 100)
FEATURE_RANK_ERROR = 0.0025


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar, cyclical and month features from the timestamp of each distinct reading.

    Readings with a null timestamp are kept, with ``is_weekend`` set to 0 and the other features null.
    """
    timestamp = col("measured_at")
    month_cols = {
        "ym_index": month_index(timestamp),
        "next_ym_index": month_index(month_start(timestamp, 1)),
        "month_start": month_start(timestamp),
    }
    readings = (
        Inputs(spark, data_dir).readings.select("reading_id", timestamp).distinct()
    )
    return readings.withColumns(hourly_calendar_features(timestamp) | month_cols).drop(
        "measured_at"
    )


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add consumption lags of 1, 24 and 168 rows within each group of the panel."""
    return Inputs(spark, data_dir).panel.withColumns(
        lag_columns(HOURLY.lags_of("consumption"))
    )


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over the previous 24 rows, requiring 12 non-null values."""
    (rolling,) = HOURLY.rollings
    df = Inputs(spark, data_dir).panel.withColumns(rolling_columns(rolling))
    stats = [
        snap_to_zero(col(name)).alias(name) for name in (rolling.mean, rolling.std)
    ]
    return df.select(*PANEL_KEY, col(rolling.count).alias("observations"), *stats)


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to the panel and add price lags of 1 and 24 rows within each group."""
    inputs = Inputs(spark, data_dir)
    priced_df = with_prices(inputs.panel, inputs.prices).select(
        *PANEL_KEY, "eur_per_mwh"
    )
    return priced_df.withColumns(lag_columns(HOURLY.lags_of("eur_per_mwh")))


def hourly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly feature table: consumption and its 16 features, for complete rows only.

    The features are the group id, calendar features, consumption lags of 1, 24 and 168 rows, its rolling mean
    and standard deviation over the previous 24 rows, the current price, and price lags of 1 and 24 rows.
    """
    df = Inputs(spark, data_dir).hourly.feature_table()
    return Outputs(spark, output_dir).write(
        "hourly_features", df, features=HOURLY.names
    )


def monthly_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly feature table, keeping only totals that have both the 1-row and 12-row lags."""
    df = MonthlyHistory(rows=Inputs(spark, data_dir).totals).feature_table()
    output_df = df.select(*MONTHLY.names, MONTHLY.target)
    return Outputs(spark, output_dir).write(
        "monthly_features", output_df, features=MONTHLY.names
    )


def monthly_lag_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly lags: ``lag_1m`` with the median of all totals, then ``lag_12m`` with ``lag_1m``."""
    history = Inputs(spark, data_dir).monthly
    median = exact_median(history.rows, MONTHLY.target)
    imputed_df = fill_missing_lags(history.with_features(), MONTHLY.lags, median)
    return imputed_df.select(
        "group_id", "ym_index", MONTHLY.target, "lag_1m", "lag_12m", "filled_lags"
    )


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped before hourly training, by group and reason.

    Each row is classified as warm-up (too early for the longest lag), missing target, missing lag, missing
    rolling statistics, missing price, or complete. The six counts add up to ``panel_rows``.
    """
    inputs = Inputs(spark, data_dir)
    return count_incomplete_rows(with_prices(inputs.panel, inputs.prices), HOURLY)


def _write_training_sets(
    outputs: Outputs, rows: DataFrame, features: FeatureSet, leading_cols: list[str]
) -> DataFrame:
    vector = feature_vector(features).alias("features")
    label = col(features.target).alias("label")
    table = outputs.table(
        f"{features.grain}_training_sets", partition_by=["split"], compression="zstd"
    )
    # Allow more concurrent writers than splits; otherwise each task sorts all its vectors by split before writing.
    with session_setting(
        outputs.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"
    ):
        return table.replace(
            rows.select(*leading_cols, vector, label), features=features.names
        )


def hourly_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = HOURLY_CUTOFF,
) -> DataFrame:
    """Write hourly feature vectors and labels, partitioned by split, with the feature names as metadata."""
    df = Inputs(spark, data_dir, cutoff).hourly.split_table()
    return _write_training_sets(
        Outputs(spark, output_dir), df, HOURLY, [*PANEL_KEY, "split"]
    )


def monthly_training_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly feature vectors and labels, partitioned by split, with the feature names as metadata.

    ``split`` is the holdout that training uses; ``calendar_split`` holds out exactly six months.
    """
    df = Inputs(spark, data_dir).monthly.feature_table()
    last_time = get_max_timestamp(df)
    splits = {
        "split": split_at(month_index_cutoff(last_time)),
        "calendar_split": split_at(calendar_cutoff(last_time)),
    }
    leading_cols = ["group_id", "ym_index", *splits]
    return _write_training_sets(
        Outputs(spark, output_dir), df.withColumns(splits), MONTHLY, leading_cols
    )


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each group's features for the first hour after the history ends. Missing features remain null."""
    history = Inputs(spark, data_dir).hourly
    return history.next_hour_features(get_max_timestamp(history.rows))


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
) -> DataFrame:
    """Compare each hourly feature's distribution and correlation with consumption across the two splits.

    Returns one row per split and feature. Large drift indicates that the model is being applied outside
    its training distribution.
    """
    feature_names = [name for name in HOURLY.names if name != "group_id"]
    return describe_features(
        Inputs(spark, data_dir, cutoff).hourly.split_table(),
        feature_names,
        HOURLY.target,
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOURLY_CUTOFF
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the continuous training columns, as a baseline for later data."""
    history = Inputs(spark, data_dir, cutoff).hourly
    value_cols = [
        HOURLY.target,
        *(name for name in HOURLY.names if name not in ("group_id", *HOUR_CALENDAR)),
    ]
    estimates = [
        approx_percentiles(name, FEATURE_PERCENTILES, FEATURE_RANK_ERROR).alias(name)
        for name in value_cols
    ]
    by_feature = (
        training_rows(history.until(history.cutoff).split_table())
        .agg(count("*").alias("row_count"), *estimates)
        .unpivot("row_count", value_cols, "feature", "estimates")
    )
    by_percent = explode_percentiles(by_feature, "estimates", FEATURE_PERCENTILES)
    return by_percent.select("feature", "percent", "row_count", "estimate")
