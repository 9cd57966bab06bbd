"""Recursive forecasting: each prediction feeds the features of later steps.

No window function can express that, but given a fixed model, groups are independent and only
their latest rows matter. Spark therefore reduces the history to one short lag buffer per group, and
each task forecasts a whole batch of buffers at once. The steps add no shuffle and no lineage.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    posexplode,
    sort_array,
    struct,
)

from panelcast.feature_sets import FeatureSet
from panelcast.functions.clock import time_literal
from panelcast.functions.numbers import ZERO_TOLERANCE
from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.scoring import Scorer, as_numpy

Arrays = Mapping[str, np.ndarray]


def build_lag_buffers(
    history_df: DataFrame,
    origins: Sequence[datetime],
    features: FeatureSet,
    constants: Sequence[str] = (),
) -> DataFrame:
    """Return the latest values per origin and group, for groups with data at or before the origin.

    Each source column of ``features`` becomes an array of at most ``features.depth`` values, latest first.
    ``constants`` are columns that never vary within a group. All origins share a single sort.
    """
    timestamp = col("measured_at")
    window = (
        Window.partitionBy("group_id")
        .orderBy(timestamp.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ages = [
        struct(
            origin.alias("origin_at"),
            count_if(timestamp <= origin).over(window).alias("age"),
        )
        for origin in map(time_literal, origins or [None])
    ]
    ranked_df = history_df.where(
        timestamp <= time_literal(max(origins, default=None))
    ).withColumn("ages", array(*ages))
    recent_df = ranked_df.select("*", inline("ages")).where(
        col("age").between(1, features.depth)
    )
    key_cols = ["origin_at", "group_id", *constants]
    lag_buffer = sort_array(collect_list(struct("age", *features.sources)))
    lag_buffers_df = recent_df.groupBy(key_cols).agg(lag_buffer.alias("trail"))
    return lag_buffers_df.select(
        *key_cols, *(col("trail")[source].alias(source) for source in features.sources)
    )


def forecast_recursively(
    lag_buffers_df: DataFrame,
    horizon_df: DataFrame,
    model: TreeEnsemble,
    missing_lag: float = math.nan,
) -> DataFrame:
    """Forecast from each lag buffer, returning unclipped predictions as ``(origin_at, group_id, step, <target>)``.

    ``horizon_df`` has one row per origin and step, holding the features that all groups share, such as
    calendar and price. Its size does not depend on the data, so it is shipped in the task closure.
    ``missing_lag`` is the fill value for a missing lag with no fallback; the default is scored as 0.
    """
    features, scorer = model.features, Scorer(model)
    shared_cols = [name for name in features.names if name in horizon_df.columns]
    constant_cols = set(features.names) & set(lag_buffers_df.columns) - set(
        features.sources
    )
    covariates = horizon_df.select(
        "origin_at", "step", *(col(name).cast("double") for name in shared_cols)
    )
    covariates = covariates.toArrow().sort_by(
        [("origin_at", "ascending"), ("step", "ascending")]
    )
    origins = np.unique(covariates["origin_at"].to_numpy())
    num_steps = len(covariates["step"].unique())
    shared_features = {
        name: covariates[name].to_numpy().reshape(len(origins), num_steps)
        for name in shared_cols
    }

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origin_indices = origins.searchsorted(as_numpy(batch["origin_at"]))
            predictions = _predict_steps(
                scorer,
                features,
                constants={
                    name: as_numpy(batch[name]).astype(float) for name in constant_cols
                },
                past={
                    source: _to_history_matrix(batch[source], features.depth)
                    for source in features.sources
                },
                future={
                    name: values[origin_indices]
                    for name, values in shared_features.items()
                },
                steps=num_steps,
                missing_lag=missing_lag,
            )
            list_array = pa.FixedSizeListArray.from_arrays(
                predictions.ravel(), num_steps
            ).cast(pa.list_(pa.float64()))
            yield batch.select(["origin_at", "group_id"]).append_column(
                "values", list_array
            )

    predictions_df = lag_buffers_df.mapInArrow(
        forecast_batches,
        "origin_at timestamp_ntz, group_id bigint, values array<double>",
    )
    exploded_df = predictions_df.select(
        "origin_at", "group_id", posexplode("values").alias("step", features.target)
    )
    return exploded_df.withColumn("step", col("step") + 1)


def _predict_steps(
    scorer: Scorer,
    features: FeatureSet,
    constants: Arrays,
    past: Arrays,
    future: Arrays,
    steps: int,
    missing_lag: float,
) -> np.ndarray:
    """Return predictions of shape ``(groups, steps)`` from input arrays with one row per group."""
    nan_padding = np.full((len(past[features.target]), steps), np.nan)
    series = {
        source: np.hstack([values, future.get(source, nan_padding)])
        for source, values in past.items()
    }
    for step in range(steps):
        position = features.depth + step
        inputs = {
            **constants,
            **{name: values[:, step] for name, values in future.items()},
        }
        for lag in features.lags:
            lag_values = series[lag.source][:, position - lag.rows]
            inputs[lag.name] = np.where(
                np.isnan(lag_values), inputs.get(lag.fallback, missing_lag), lag_values
            )
        for rolling in features.rollings:
            window_values = series[rolling.source][
                :, position - rolling.rows : position
            ]
            inputs[rolling.mean], inputs[rolling.std] = _mean_and_stddev(
                window_values, rolling.min_values
            )
        series[features.target][:, position] = scorer.predict(
            [inputs[name] for name in features.names]
        )
    return series[features.target][:, features.depth :]


def _to_history_matrix(lag_buffers: pa.ListArray, depth: int) -> np.ndarray:
    padded = pc.list_slice(lag_buffers, 0, depth, return_fixed_size_list=True)
    return as_numpy(padded.flatten()).reshape(-1, depth)[:, ::-1]


def _mean_and_stddev(window_values: np.ndarray, min_values: int) -> np.ndarray:
    count = np.count_nonzero(~np.isnan(window_values), axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.nansum(window_values, axis=1) / count
        stddev = np.sqrt(
            np.nansum((window_values - mean[:, None]) ** 2, axis=1) / (count - 1)
        )
    stats = np.where(count >= min_values, [mean, stddev], np.nan)
    return np.where(np.abs(stats) < ZERO_TOLERANCE, 0.0, stats)
