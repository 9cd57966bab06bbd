"""Batch scoring and forecasting jobs that use the saved models, plus jobs that combine forecasts with history."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.functions.clock import month_index, month_start, time_literal
from panelcast.functions.numbers import nan_to_null
from panelcast.functions.text import category
from panelcast.models.scoring import prediction
from panelcast.operators.forecast_log import deduplicate_forecasts
from panelcast.operators.grain import active_groups
from panelcast.operators.horizon import expand_hourly_horizon, expand_monthly_horizon
from panelcast.operators.panel import PANEL_KEY, distinct_groups, get_max_timestamp
from panelcast.operators.prices import with_prices
from panelcast.operators.recursion import forecast_recursively
from panelcast.operators.splits import HOURLY_CUTOFF
from panelcast.plans.context import Inputs, Outputs
from panelcast.sources.scratch import materialize


def _groups_at_origin(rows: DataFrame) -> DataFrame:
    return distinct_groups(rows).withColumn(
        "origin_at", time_literal(get_max_timestamp(rows))
    )


def future_grid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 48-hour forecast grid for each group, joined with the published prices."""
    inputs = Inputs(spark, data_dir)
    grid = with_prices(
        expand_hourly_horizon(_groups_at_origin(inputs.readings), HOURLY.horizon),
        inputs.prices,
    )
    return grid.select("group_id", "step", "measured_at", "eur_per_mwh")


def future_grid_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 12-month forecast grid for each group."""
    groups = _groups_at_origin(Inputs(spark, data_dir).readings)
    return expand_monthly_horizon(groups, MONTHLY.horizon).drop("origin_at")


def score_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    cutoff: datetime = HOURLY_CUTOFF,
) -> DataFrame:
    """Score each complete hourly feature row one step ahead using observed lags, and write the result."""
    inputs = Inputs(spark, data_dir, cutoff)
    prediction_col = prediction(inputs.stored_model(HOURLY, model_path)).alias(
        "prediction"
    )
    scored = inputs.hourly.split_table().select(
        *PANEL_KEY, "split", HOURLY.target, prediction_col
    )
    return Outputs(spark, output_dir).write("hourly_scores", scored)


def score_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score each complete monthly feature row one step ahead using observed lags, and write the result."""
    inputs = Inputs(spark, data_dir)
    prediction_col = prediction(inputs.stored_model(MONTHLY, model_path)).alias(
        "prediction"
    )
    scored = inputs.monthly.split_table().select(
        "group_id", "ym_index", "split", MONTHLY.target, prediction_col
    )
    return Outputs(spark, output_dir).write("monthly_scores", scored)


def forecast_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write a recursive 48-hour forecast for every group, including those with short or inactive series.

    Predictions feed later lags and rolling statistics. Prices are looked up, never predicted.
    """
    inputs = Inputs(spark, data_dir)
    forecast = inputs.hourly.forecast(inputs.stored_model(HOURLY, model_path))
    return (
        Outputs(spark, output_dir).write("hourly_forecast", forecast).drop("origin_at")
    )


def forecast_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write a recursive 12-month forecast for every group; predictions feed later lags."""
    inputs = Inputs(spark, data_dir)
    model = inputs.stored_model(MONTHLY, model_path)
    forecast = Outputs(spark, output_dir).write(
        "monthly_forecast", inputs.monthly.forecast(model)
    )
    ym_index = month_index(col("measured_at")).alias("ym_index")
    return forecast.select("group_id", "step", ym_index, "measured_at", MONTHLY.target)


def forecast_with_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default 48-hour forecast with one that imputes missing prices from the previous day instead of 0."""
    inputs = Inputs(spark, data_dir)
    history = inputs.hourly
    model = inputs.stored_model(HOURLY)
    origins = history.origins()
    lookback_windows = materialize(history.trails(origins))
    filled_horizon = replace(history, fill_prices=True).horizon(origins)
    baseline = forecast_recursively(
        lookback_windows, history.horizon(origins), model
    ).withColumnRenamed(HOURLY.target, "plain")
    filled = forecast_recursively(
        lookback_windows, filled_horizon, model
    ).withColumnRenamed(HOURLY.target, "filled")
    prices = filled_horizon.select(
        "step", "measured_at", col("eur_per_mwh").alias("price_used")
    )
    comparison = baseline.join(filled, ["group_id", "step"]).join(prices, "step")
    return comparison.select("group_id", *prices.columns, "plain", "filled")


def regional_purchase_plan(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Estimate the energy to buy and its spot cost per region for each of the next 48 hours.

    ``hourly_groups`` have an hourly value in the last week and contribute their forecast.
    ``monthly_groups`` were last read for the current or previous month and contribute that reading's
    hourly average. The remaining ``ended_groups`` contribute zero. Hours without a published price
    use the previous day's price for both the forecast and the cost.
    """
    inputs = Inputs(spark, data_dir)
    history = replace(inputs.hourly, fill_prices=True)
    origins = history.origins()
    metering = coalesce("metering", lit("ended"))
    energy = when(metering == "hourly", col(HOURLY.target)).when(
        metering == "monthly", col("last_rate")
    )
    group_counts = [
        count_if(metering == kind).alias(f"{kind}_groups")
        for kind in ("hourly", "monthly", "ended")
    ]
    totals = (
        history.forecast(inputs.stored_model(HOURLY, model_path), origins)
        .join(
            active_groups(inputs.readings, max(origins, default=None)),
            "group_id",
            "left",
        )
        .join(inputs.table("customer_groups"), "group_id", "left")
        .groupBy(category(col("region")).alias("region"), "measured_at")
        .agg(*group_counts, F.sum(energy.otherwise(0.0)).alias(HOURLY.target))
    )
    priced_totals = totals.join(history.horizon(origins), "measured_at").select(
        *totals.columns, "eur_per_mwh"
    )
    return priced_totals.withColumn("cost_eur", col(HOURLY.target) * col("eur_per_mwh"))


def prediction_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the monthly history by 12 months, joining in predictions from the latest logged monthly run.

    ``source`` is ``history``, ``forecast``, or ``open`` for a month without a valid prediction. Predictions
    never overwrite history or add rows.
    """
    inputs = Inputs(spark, data_dir)
    log = inputs.table("forecast_log").where(col("grain") == MONTHLY.grain)
    latest_run = log.where(col("origin_at") == log.agg(F.max("origin_at")).scalar())
    predictions = deduplicate_forecasts(
        latest_run.withColumn("measured_at", month_start(col("measured_at")))
    )

    future_grid = expand_monthly_horizon(
        _groups_at_origin(inputs.readings), MONTHLY.horizon
    )
    source_col = (
        when(col("prediction").isNull(), "open").otherwise("forecast").alias("source")
    )
    future_months = future_grid.join(predictions, PANEL_KEY, "left").select(
        "group_id", "ym_index", col("prediction").alias(MONTHLY.target), source_col
    )
    history = inputs.totals.select(
        "group_id", "ym_index", MONTHLY.target, lit("history").alias("source")
    )
    return history.unionByName(future_months)


def append_forecast_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the priced panel with all logged hourly forecasts, filling missing columns with null."""
    inputs = Inputs(spark, data_dir)
    history = with_prices(inputs.panel, inputs.prices).select(
        lit("history").alias("source"), *PANEL_KEY, "consumption", "eur_per_mwh"
    )
    log = inputs.table("forecast_log").where(col("grain") == HOURLY.grain)
    forecasts = log.select(
        lit("forecast").alias("source"),
        *PANEL_KEY,
        nan_to_null("prediction").alias("consumption"),
        "forecast_id",
        "origin_at",
    )
    return history.unionByName(forecasts, allowMissingColumns=True)
