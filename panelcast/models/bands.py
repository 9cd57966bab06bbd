"""Quantile predictions from a point model and its residuals on a held-out calibration set.

Residuals grow with consumption, so each range of predicted values is calibrated separately. This
is split conformal prediction with Mondrian categories (Boström and Johansson, 2020).
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from panelcast.feature_sets import FeatureSet
from panelcast.functions.clock import time_literal
from panelcast.models.boosting import BoostingSettings, TrainedModel, fit
from panelcast.models.scoring import prediction
from panelcast.operators.ranking import compute_quantile_boundaries, with_range_index
from panelcast.operators.sketches import approx_percentiles
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table

PERCENTS = (10, 50, 90)
CALIBRATION_SHARE = 0.2
PREDICTION_RANGES = 16
_RANK_ERROR = 0.001


@dataclass(frozen=True)
class BandModel:
    """A prediction interval model. ``offsets[n]`` holds the error percentiles of the n-th range between ``cuts``."""

    point: TrainedModel
    cuts: list[float]
    offsets: list[list[float]]

    def with_quantiles(self, df: DataFrame) -> DataFrame:
        """Add ``q10``, ``q50`` and ``q90`` to feature rows."""
        scored_df = df.withColumn("_point", prediction(self.point.ensemble))
        offsets = lit(self.offsets)[col("_range")]
        quantiles = {
            f"q{percent}": col("_point") + offsets[index]
            for index, percent in enumerate(PERCENTS)
        }
        binned_df = with_range_index(scored_df, "_point", self.cuts, "_range")
        return binned_df.withColumns(quantiles).drop("_point", "_range")

    def save(self, table: Table) -> None:
        self.point.save(table, percents=PERCENTS, cuts=self.cuts, offsets=self.offsets)

    @classmethod
    def load(cls, table: Table, features: FeatureSet) -> Self:
        properties = table.properties()
        return cls(
            TrainedModel.load(table, features),
            properties["cuts"],
            properties["offsets"],
        )


def fit_bands(
    df: DataFrame, features: FeatureSet, settings: BoostingSettings
) -> BandModel:
    """Fit the point model on the earliest 80% of rows and calibrate on the latest 20%."""
    time_col = col("measured_at")
    cutoff = df.agg(
        percentile_approx(time_col, 1 - CALIBRATION_SHARE, round(1 / _RANK_ERROR))
    ).first()[0]
    point_model = fit(df.where(time_col <= time_literal(cutoff)), features, settings)

    calibration_df = df.where(time_col > time_literal(cutoff)).withColumn(
        "point", prediction(point_model.ensemble)
    )
    errors_df = materialize(
        calibration_df.select(
            "point", (col(features.target) - col("point")).alias("error")
        )
    )
    cuts = compute_quantile_boundaries(errors_df, "point", PREDICTION_RANGES)
    return BandModel(point_model, cuts, _compute_error_percentiles(errors_df, cuts))


def _compute_error_percentiles(
    errors_df: DataFrame, cuts: list[float]
) -> list[list[float]]:
    """Compute error percentiles per prediction range. Empty ranges fall back to the overall percentiles."""
    agg_expr = approx_percentiles("error", PERCENTS, _RANK_ERROR)
    range_indices = range(len(cuts) + 1)
    by_range = dict(
        with_range_index(errors_df, "point", cuts, "range")
        .groupBy("range")
        .agg(agg_expr)
        .collect()
    )
    if len(by_range) < len(range_indices):
        overall = errors_df.agg(agg_expr).first()[0] or [0.0] * len(PERCENTS)
        by_range = dict.fromkeys(range_indices, overall) | by_range
    return [by_range[index] for index in range_indices]
