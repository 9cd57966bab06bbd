"""Evaluate predictions against actuals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from panelcast.feature_sets import HOURLY, MONTHLY
from panelcast.functions.clock import month_start, time_literal
from panelcast.functions.metrics import error_summary, mean_absolute_error
from panelcast.functions.text import category
from panelcast.models.boosting import TrainedModel
from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.scoring import prediction
from panelcast.operators.history import History
from panelcast.operators.panel import (
    PANEL_KEY,
    build_panel,
    deduplicate_readings,
    sum_by_month,
)
from panelcast.operators.splits import TRAIN, VALID, validation_rows

REGISTER_DIMENSIONS = ("region", "segment", "product")


def baseline_error(
    model: TrainedModel, actual: Column, condition: Column | None = None
) -> Column:
    """Return an aggregate expression for the MAE of always predicting the model's training mean."""
    return mean_absolute_error(
        lit(model.train_mean).cast("double"), actual, condition
    ).alias("baseline_mae")


def fit_report(df: DataFrame, model: TrainedModel, *aggregates: Column) -> DataFrame:
    """Summarise one-step-ahead training and validation errors in one row; metrics for an empty split are null."""
    predicted = (
        prediction(model.ensemble) if model.train_rows else lit(None).cast("double")
    )
    actual = col(model.ensemble.features.target)
    split = col("split")
    return df.withColumn("prediction", predicted).agg(
        lit(model.train_rows).cast("bigint").alias("train_rows"),
        count_if(split == VALID).alias("valid_rows"),
        lit(model.settings.rounds).alias("rounds"),
        mean_absolute_error(col("prediction"), actual, split == TRAIN).alias(
            "train_mae"
        ),
        mean_absolute_error(col("prediction"), actual, split == VALID).alias(
            "valid_mae"
        ),
        baseline_error(model, actual, split == VALID),
        *aggregates,
    )


def validation_report(
    df: DataFrame, model: TrainedModel, *aggregates: Column
) -> DataFrame:
    """Run ``fit_report`` on the validation split only, skipping the pass over the training rows."""
    return fit_report(validation_rows(df), model, *aggregates).drop(
        "rounds", "train_mae"
    )


def backtest(
    history: History,
    model: TreeEnsemble,
    origins: Sequence[datetime],
    *aggregates: Column
) -> DataFrame:
    """Replay the recursive forecast from past origins and summarise its error per origin and step."""
    target = history.features.target
    predictions = history.forecast(model, origins).withColumnRenamed(
        target, "prediction"
    )
    actuals = history.rows_after(origins).select(
        *PANEL_KEY, col(target).alias("actual")
    )
    by_step = predictions.join(actuals, PANEL_KEY, "left").groupBy(
        "origin_at", "step", "measured_at"
    )
    return by_step.agg(*error_summary(col("prediction"), col("actual")), *aggregates)


def compare_with_naive_baselines(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return one row of error metrics for the model and for each naive baseline (target lag or rolling mean)."""
    features = model.features
    lag_names = [lag.name for lag in features.lags_of(features.target)]
    metrics = [
        struct(
            lit(method).alias("method"),
            *error_summary(col(method), col(features.target)),
        )
        for method in (
            "model",
            *lag_names,
            *(rolling.mean for rolling in features.rollings),
        )
    ]
    summary_df = df.withColumn("model", prediction(model)).agg(
        array(*metrics).alias("results")
    )
    metrics_df = summary_df.select(
        lit(features.grain).alias("grain"), inline("results")
    )
    return metrics_df.drop("forecast_rows").withColumnRenamed(
        "scored_rows", "valid_rows"
    )


def error_breakdown(scored_df: DataFrame, register: DataFrame) -> DataFrame:
    """Aggregate hourly prediction errors by group, by each register dimension, and overall.

    Errors are pre-aggregated by group, so the register is joined to one row per group.
    """
    actual = col("consumption")
    group_totals = scored_df.groupBy("group_id").agg(
        count("*").alias("rows"),
        F.sum(F.abs(col("prediction") - actual)).alias("error"),
        F.sum(F.abs(actual)).alias("volume"),
    )
    dimensions = {
        "group": col("group_id").cast("string"),
        **{name: category(col(name)) for name in REGISTER_DIMENSIONS},
        "all": lit("all"),
    }
    dimension_members = explode(
        map_from_arrays(lit(list(dimensions)), array(*dimensions.values()))
    )
    return (
        group_totals.join(register, "group_id", "left")
        .select(
            "rows", "error", "volume", dimension_members.alias("dimension", "member")
        )
        .groupBy("dimension", "member")
        .agg(
            F.sum("rows").alias("valid_rows"),
            (F.sum("error") / F.sum("rows")).alias("mae"),
            try_divide(F.sum("error"), F.sum("volume")).alias("relative_error"),
        )
    )


def with_actuals(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Add an ``actual`` column: hourly consumption or the monthly total, depending on each row's ``grain``.

    Each grain's time range is collected first, so only the readings within it are scanned.
    """
    is_hourly = col("grain") == HOURLY.grain
    time = col("measured_at")
    hour = when(is_hourly, time)
    month = when(~is_hourly, time)
    bounds_df = predictions.agg(
        F.min(hour),
        F.max(hour),
        month_start(F.min(month)),
        month_start(F.max(month), 1),
    )
    first_hour, last_hour, start_month, end_month = map(time_literal, bounds_df.first())
    hourly_df = build_panel(readings.where(time.between(first_hour, last_hour)))
    monthly_df = sum_by_month(
        deduplicate_readings(readings.where((time >= start_month) & (time < end_month)))
    )

    join_keys = ["grain", "group_id", "period"]
    actuals = hourly_df.select(lit(HOURLY.grain), *PANEL_KEY, HOURLY.target).union(
        monthly_df.select(lit(MONTHLY.grain), *PANEL_KEY, MONTHLY.target)
    )
    keyed_df = predictions.withColumn("period", coalesce(hour, month_start(month)))
    return keyed_df.join(actuals.toDF(*join_keys, "actual"), join_keys, "left").drop(
        "period"
    )
