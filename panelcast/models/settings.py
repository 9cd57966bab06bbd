"""Gradient boosting hyperparameters and the MLlib estimators built from them."""

import math
from dataclasses import dataclass
from typing import Any

from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

_TREES_PER_CHECKPOINT = 25


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for squared-loss boosting without early stopping. Defaults are the production values."""

    rounds: int = 2000
    learning_rate: float = 0.05
    leaves: int = 63
    feature_fraction: float = 0.9
    row_fraction: float = 0.8
    bins: int = 255
    min_leaf_rows: int = 20
    seed: int = 1

    @property
    def step(self) -> float:
        """The MLlib step size: half the learning rate, because MLlib fits each tree to twice the residual."""
        return self.learning_rate / 2

    @property
    def depth(self) -> int:
        """The maximum tree depth, derived from ``leaves`` because trees grow level-wise."""
        return math.ceil(math.log2(self.leaves))

    def estimator(self, target_col: str) -> GBTRegressor:
        """Build the MLlib estimator that most closely matches these settings."""
        params = {
            "maxIter": self.rounds,
            "stepSize": self.step,
            "checkpointInterval": _TREES_PER_CHECKPOINT,
        }
        return GBTRegressor(
            labelCol=target_col,
            lossType="squared",
            seed=self.seed,
            **params,
            **self._tree_options()
        )

    def tree_estimator(self, gradient: str, round_no: int) -> RandomForestRegressor:
        """Build a single-tree estimator that samples the same rows and features as ``estimator`` in ``round_no``."""
        seed = self.seed + round_no - 1
        return RandomForestRegressor(
            labelCol=gradient,
            numTrees=1,
            bootstrap=False,
            seed=seed,
            **self._tree_options()
        )

    def _tree_options(self) -> dict[str, Any]:
        return {
            "maxDepth": self.depth,
            "featureSubsetStrategy": str(float(self.feature_fraction)),
            "subsamplingRate": self.row_fraction,
            "maxBins": self.bins,
            "minInstancesPerNode": self.min_leaf_rows,
        }
