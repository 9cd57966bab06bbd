"""Deduplicate and serve the forecast log, in which rows may be resent, retried or missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    greatest,
    size,
    sort_array,
    struct,
    when,
)

from panelcast.feature_sets import HOURLY
from panelcast.functions.clock import hours_between, months_between
from panelcast.operators.panel import PANEL_KEY, collect_days, get_last_row_per_key
from panelcast.sources.table import Table

RUN_KEY = ["grain", "origin_at"]
SERVING_KEY = ["grain", *PANEL_KEY]


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Drop log rows whose prediction is null or NaN."""
    return log_df.dropna(subset=["prediction"])


def deduplicate_forecasts(log_df: DataFrame) -> DataFrame:
    """Return one prediction per run, group and timestamp, deduplicating resent rows and averaging retries."""
    deduplicated_df = filter_valid_predictions(log_df).dropDuplicates(
        ["forecast_id", *RUN_KEY, *PANEL_KEY]
    )
    return deduplicated_df.groupBy(*RUN_KEY, *PANEL_KEY).agg(
        avg("prediction").alias("prediction")
    )


def with_step(forecasts: DataFrame) -> DataFrame:
    """Add ``step``, the lead time from the forecast origin in whole hours or calendar months."""
    origin = col("origin_at")
    time = col("measured_at")
    step = when(col("grain") == HOURLY.grain, hours_between(origin, time))
    return forecasts.withColumn(
        "step", step.otherwise(months_between(origin, time)).cast("int")
    )


def merge_into_serving(serving_table: Table, log_df: DataFrame) -> None:
    """Upsert the latest valid forecast per grain, group and timestamp into the serving table.

    Each stored row tracks its distinct origins, at most one per horizon step, so the merge is
    idempotent and order-independent.
    """
    value_cols = ["origin_at", "forecast_id", "prediction"]
    valid_df = filter_valid_predictions(log_df).select(*SERVING_KEY, *value_cols)
    latest_df = get_last_row_per_key(
        valid_df,
        SERVING_KEY,
        value_cols,
        collect_set("origin_at").alias("origins_seen"),
    )
    joined_df = serving_table.with_stored(latest_df, collect_days(valid_df))
    latest_forecast = greatest(
        struct(*value_cols), struct(*(f"stored.{name}" for name in value_cols))
    )
    origins_seen = sort_array(
        array_union("origins_seen", coalesce("stored.origins_seen", "origins_seen"))
    )
    columns = [
        *(latest_forecast[name].alias(name) for name in value_cols),
        origins_seen.alias("origins_seen"),
    ]
    serving_table.upsert(joined_df.select(*SERVING_KEY, *columns))


def read_serving_forecasts(serving_table: Table) -> DataFrame:
    """Read the serving table, with each row's number of distinct forecast origins as ``origins``."""
    return (
        serving_table.read()
        .withColumn("origins", size("origins_seen").cast("bigint"))
        .drop("origins_seen")
    )
