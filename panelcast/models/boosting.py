"""Fit one gradient-boosted model for all groups, and store it with its settings."""

import logging
import math
import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from panelcast.feature_sets import FeatureSet
from panelcast.models.bins import FeatureBins
from panelcast.models.ensemble import ModelError, Node, TreeEnsemble
from panelcast.models.packed import PackedRows
from panelcast.models.settings import BoostingSettings
from panelcast.operators.panel import PANEL_KEY
from panelcast.session import run_concurrently
from panelcast.sources.scratch import get_scratch_root
from panelcast.sources.table import Table

logger = logging.getLogger(__name__)

MAX_MLLIB_ROWS = 1_000_000

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 2_000_000
_NODE_TEXT = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class TrainedModel:
    """An ensemble and its training metadata. ``importances``, in feature order, is only set for single-run fits."""

    ensemble: TreeEnsemble
    settings: BoostingSettings
    train_rows: int
    train_mean: float | None
    importances: Sequence[float] | None

    def save(self, table: Table, **properties: object) -> None:
        """Save the trees, ordered feature names and settings in a single write."""
        if not self.train_rows:
            raise ModelError(
                f"There is nothing to train the {self.ensemble.features.grain} model on: no complete row lies "
                "before the validation period. Give a longer history or a later cutoff."
            )
        table.replace(
            self.ensemble.to_rows(table.spark),
            features=self.ensemble.features.names,
            settings=asdict(self.settings),
            train_rows=self.train_rows,
            train_mean=self.train_mean,
            importances=self.importances,
            **properties,
        )

    @classmethod
    def load(cls, table: Table, features: FeatureSet) -> Self:
        """Load a model written by ``save``, validating that it was trained on ``features``."""
        properties = table.properties()
        return cls(
            load_ensemble(table, features),
            BoostingSettings(**properties["settings"]),
            properties["train_rows"],
            properties["train_mean"],
            properties["importances"],
        )


def load_ensemble(table: Table, features: FeatureSet) -> TreeEnsemble:
    """Load the ensemble from a model table, validating that it was trained on ``features``."""
    names = table.properties()["features"]
    if tuple(names) != features.names:
        raise ModelError(
            f"The model at {table.path} was trained on other features: {names}"
        )
    return TreeEnsemble.from_rows(table.read(), features)


def needs_packing(rows: int) -> bool:
    """Return whether the training row count is too large to cache in MLlib's format."""
    return rows > MAX_MLLIB_ROWS


def task_count(rows: int) -> int:
    """Return the number of training partitions for the given row count.

    Each tree level waits for its slowest task. A power of two fills whole task waves on typical
    core counts, where one extra task would run alone as a straggler.
    """
    target_exponent = max(round(math.log2(rows / _MIN_ROWS_PER_TASK) / 2), 0)
    return 2 ** max(target_exponent, math.ceil(math.log2(rows / _MAX_ROWS_PER_TASK)))


@contextmanager
def arranged(binned: DataFrame, count: int) -> Iterator[DataFrame]:
    """Cache ``count`` binned rows, deterministically partitioned and sorted, with ``features`` as a vector."""
    get_scratch_root(
        binned.sparkSession
    )  # Long fits truncate their lineage with checkpoints.
    df = binned.repartition(task_count(count), *PANEL_KEY).sortWithinPartitions(
        PANEL_KEY
    )
    df = df.withColumn("features", array_to_vector(col("features"))).persist()
    try:
        yield df
    finally:
        df.unpersist()


def fit(
    rows: DataFrame,
    features: FeatureSet,
    settings: BoostingSettings,
    bins: FeatureBins | None = None,
) -> TrainedModel:
    """Fit a model on all of ``rows``, which must have no missing values and should be materialised.

    For MLlib, rows are hash-partitioned by key and sorted, with the partition count derived from the row count.
    This avoids skew from large groups and makes seeded sampling independent of input layout and cluster size.
    Large datasets are packed instead, and train the same kind of trees using deterministic key-based sampling.
    Empty input yields a placeholder model, which reports null errors and is never saved.
    """
    return fit_candidates(rows, features, [settings], bins)[0]


def fit_candidates(
    rows: DataFrame,
    features: FeatureSet,
    candidates: Sequence[BoostingSettings],
    bins: FeatureBins | None = None,
) -> list[TrainedModel]:
    """Fit one model per candidate on a shared copy of the prepared rows. All must use the same bin count.

    Packed fits run sequentially: each saturates all cores, and running them together would spill the cache to disk.
    """
    row_count, target_mean = rows.agg(F.count("*"), avg(features.target)).first()
    if row_count == 0:
        logger.warning(
            "No complete %s rows lie before the validation cutoff; nothing is learnt.",
            features.grain,
        )
        placeholder = TreeEnsemble(features, [[Node(leaf_value=0.0)]], [1])
        return [
            TrainedModel(placeholder, settings, 0, None, [0.0] * len(features.names))
            for settings in candidates
        ]

    (bin_count,) = {settings.bins for settings in candidates}
    bins = bins or FeatureBins.learn(rows, row_count, features, bin_count)

    def fit_packed(packed: PackedRows, settings: BoostingSettings) -> TrainedModel:
        trees, gains = zip(*packed.boost(settings))
        ensemble = TreeEnsemble(features, list(trees), list(range(1, len(trees) + 1)))
        total_gains = sum(gains)
        return TrainedModel(
            ensemble,
            settings,
            row_count,
            target_mean,
            (total_gains / (total_gains.sum() or 1)).tolist(),
        )

    def fit_mllib(train_df: DataFrame, settings: BoostingSettings) -> TrainedModel:
        fitted = settings.estimator(features.target).fit(train_df)
        importances = fitted.featureImportances.toArray().tolist()
        return TrainedModel(
            bins.restore(to_ensemble(fitted, features)),
            settings,
            row_count,
            target_mean,
            importances,
        )

    if needs_packing(row_count):
        with closing(PackedRows(rows, bins)) as packed:
            return [fit_packed(packed, settings) for settings in candidates]
    with arranged(bins.apply(rows), row_count) as train_df:
        return run_concurrently(
            rows.sparkSession,
            *(partial(fit_mllib, train_df, settings) for settings in candidates),
        )


def to_ensemble(
    fitted: GBTRegressionModel | RandomForestRegressionModel,
    features: FeatureSet,
    scale: float = 1.0,
) -> TreeEnsemble:
    """Parse MLlib's pre-order debug string, multiplying leaf values by ``scale`` and their tree's weight."""
    nodes = _NODE_TEXT.findall(fitted.toDebugString)
    if len(nodes) != fitted.totalNumNodes:
        raise ModelError(
            f"Only {len(nodes)} of the {fitted.totalNumNodes} nodes that MLlib fitted could be read"
        )
    node_iter = iter(nodes)

    def add_subtree(tree: list[Node], weight: float) -> int:
        feature, threshold, value = next(node_iter)
        node_index = len(tree)
        tree.append(Node(leaf_value=weight * float(value)) if value else Node())
        if not value:
            left = add_subtree(tree, weight)
            right = add_subtree(tree, weight)
            tree[node_index] = Node(
                features.names[int(feature)], float(threshold), left, right
            )
        return node_index

    trees = []
    for weight in fitted.treeWeights:
        trees.append([])
        add_subtree(trees[-1], scale * weight)
    return TreeEnsemble(features, trees, list(range(1, len(trees) + 1)))
