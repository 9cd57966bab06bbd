"""A portable representation of additive tree models, whether trained here or imported.

A tree is a list of nodes rooted at index 0. A row goes left if its feature is at most the threshold,
with missing values treated as 0. The prediction is the unweighted sum of the leaf values reached.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.feature_sets import FeatureSet

# The model is serialised with every task. Its size is bounded by the training settings, not the data volume.
MAX_TREES = 20_000

NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_value": pa.float64(),
    }
)


class ModelError(ValueError):
    """Raised when a model is invalid or incompatible."""


class Node(NamedTuple):
    """A split, whose children are indices into the tree's node list, or a leaf with only a value."""

    feature: str | None = None
    threshold: float | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees in boosting order, with their round numbers and the features they may split on."""

    features: FeatureSet
    trees: Sequence[Sequence[Node]]
    round_numbers: Sequence[int]

    def __post_init__(self) -> None:
        unknown = {node.feature for tree in self.trees for node in tree} - {
            None,
            *self.features.names,
        }
        if unknown:
            raise ModelError(
                f"The {self.features.grain} model uses unknown features: {sorted(unknown)}"
            )

    @classmethod
    def from_rows(cls, trees_df: DataFrame, features: FeatureSet) -> Self:
        """Load the trees of one grain from rows of ``(tree_id, grain, round_no, nodes)``."""
        rows = trees_df.where(col("grain") == features.grain).take(MAX_TREES + 1)
        if not 0 < len(rows) <= MAX_TREES:
            raise ModelError(
                f"The {features.grain} model must have between 1 and {MAX_TREES} trees"
            )
        rows.sort(key=lambda row: (row.round_no, row.tree_id))
        trees = [[Node(*node) for node in row.nodes] for row in rows]
        return cls(features, trees, [row.round_no for row in rows])

    def to_rows(self, spark: SparkSession, first_id: int = 1) -> DataFrame:
        """Return a DataFrame with one row per tree; the inverse of ``from_rows``."""
        columns = {
            "tree_id": pa.array(
                range(first_id, first_id + len(self.trees)), pa.int64()
            ),
            "grain": pa.array([self.features.grain] * len(self.trees), pa.string()),
            "round_no": pa.array(self.round_numbers, pa.int32()),
            "nodes": pa.array(self.trees, pa.list_(NODE_TYPE)),
        }
        return spark.createDataFrame(pa.table(columns)).coalesce(1)
