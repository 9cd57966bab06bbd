"""Candidate split thresholds for each feature, computed once per training run.

MLlib would recompute them from a new sample on every restart. Passing it bin indices instead keeps
the thresholds the same in every boosting round, even if training is interrupted and resumed.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from panelcast.feature_sets import FeatureSet
from panelcast.models.ensemble import Node, TreeEnsemble
from panelcast.operators.panel import PANEL_KEY

SAMPLED_ROWS_PER_BIN = 256
# Minimum bin size as a fraction of the average, so that MLlib's own sample covers every bin.
_MIN_BIN_FRACTION = 1 / 8


@dataclass(frozen=True)
class FeatureBins:
    """Bin edges per feature. Bin ``n`` covers values from edge ``n - 1`` (exclusive) to edge ``n`` (inclusive)."""

    features: FeatureSet
    cuts: dict[str, list[float]]

    @classmethod
    def learn(
        cls, df: DataFrame, row_count: int, features: FeatureSet, max_bins: int
    ) -> Self:
        """Compute approximately equal-frequency bins from a deterministic sample based on the key hash."""
        is_sampled = (
            pmod(xxhash64(*PANEL_KEY), lit(row_count)) < max_bins * SAMPLED_ROWS_PER_BIN
        )
        sample = df.where(is_sampled).select(*features.names).toArrow()
        return cls(
            features,
            {
                name: _compute_bin_edges(
                    sample[name].to_numpy().astype(float), max_bins
                )
                for name in features.names
            },
        )

    @property
    def width(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.cuts.values())) + 1

    def apply(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the key, target and ``extra_cols``, plus a ``features`` array of bin indices."""
        names = list(self.features.names)
        bin_cols = [f"{name}_bin" for name in names]
        edges = [
            [-np.inf, *np.nextafter(self.cuts[name], np.inf).tolist(), np.inf]
            for name in names
        ]
        binned_df = Bucketizer(
            splitsArray=edges, inputCols=names, outputCols=bin_cols
        ).transform(df)
        return binned_df.select(
            *PANEL_KEY,
            self.features.target,
            *extra_cols,
            array(bin_cols).alias("features"),
        )

    def restore(self, model: TreeEnsemble) -> TreeEnsemble:
        """Convert a model trained on bin indices to one that splits on raw feature values."""
        return replace(model, trees=list(map(self.on_values, model.trees)))

    def on_values(self, tree: Sequence[Node]) -> list[Node]:
        """Convert a tree's thresholds from bin indices to raw feature values."""
        return [
            (
                node._replace(threshold=self.cuts[node.feature][int(node.threshold)])
                if node.feature
                else node
            )
            for node in tree
        ]

    def on_bins(self, tree: Sequence[Node]) -> list[Node]:
        """Convert a tree's thresholds to bin indices; the inverse of ``on_values``."""
        return [
            (
                node._replace(
                    threshold=bisect_left(self.cuts[node.feature], node.threshold)
                )
                if node.feature
                else node
            )
            for node in tree
        ]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values, ignoring rounding error. A constant is its own edge."""
    values = np.sort(values)
    candidates = (
        np.flatnonzero(~np.isclose(values[:-1], values[1:], rtol=1e-12, atol=1e-12)) + 1
    )
    if len(candidates) >= max_bins:
        candidates = np.unique(
            candidates.take(
                candidates.searchsorted(
                    np.arange(1, max_bins) * len(values) / max_bins
                ),
                mode="clip",
            )
        )
    min_bin_size = _MIN_BIN_FRACTION * len(values) / max_bins
    bin_starts = [0]
    for candidate in candidates.tolist():
        if min(candidate - bin_starts[-1], len(values) - candidate) >= min_bin_size:
            bin_starts.append(candidate)
    return [
        float(values[start - 1 : start + 1].mean()) for start in bin_starts[1:]
    ] or [float(values[-1])]
