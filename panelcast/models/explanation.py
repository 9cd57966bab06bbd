"""Decompose a tree model's predictions into feature contributions along decision paths (Saabas, 2014).

A node's expected value is the mean leaf value of the background rows that pass through it. Each split
attributes the change in expected value to its feature, so contributions depend only on the leaf reached.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from panelcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.scoring import Scorer, as_numpy, model_inputs


class _Nodes:
    """The nodes of all trees, flattened into parallel arrays. Both child indices of a leaf point to itself."""

    def __init__(self, model: TreeEnsemble):
        names = model.features.names
        self.roots = np.cumsum([0, *map(len, model.trees)])[:-1]
        rows = [
            (
                (
                    names.index(node.feature),
                    node.threshold,
                    root + node.left_child,
                    root + node.right_child,
                    0.0,
                )
                if node.feature
                else (0, 0.0, root + index, root + index, node.leaf_value)
            )
            for root, tree in zip(self.roots, model.trees)
            for index, node in enumerate(tree)
        ]
        self.features, self.thresholds, self.left, self.right, self.values = map(
            np.array, zip(*rows)
        )
        self.width = len(names)
        indexed_trees = [
            [node._replace(leaf_value=root + index) for index, node in enumerate(tree)]
            for root, tree in zip(self.roots, model.trees)
        ]
        self._leaf_numbers = Scorer(replace(model, trees=indexed_trees))

    def leaves(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree."""
        for leaf_indices in self._leaf_numbers.predict_by_tree(
            [as_numpy(column) for column in columns]
        ):
            yield leaf_indices.astype(np.intp)

    def credits(self, leaf_counts: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the base value and each node's cumulative contributions from background row counts per leaf."""
        levels, splits = [], self.roots
        while len(splits := splits[self.left[splits] != splits]):
            levels.append(splits)
            splits = np.concatenate([self.left[splits], self.right[splits]])
        sums = np.column_stack([leaf_counts * self.values, leaf_counts])
        for splits in reversed(levels):
            sums[splits] = sums[self.left[splits]] + sums[self.right[splits]]

        value_sums, node_counts = sums.T
        is_leaf = self.left == np.arange(len(self.left))
        expected = np.where(
            is_leaf, self.values, value_sums / np.maximum(node_counts, 1)
        )
        contributions = np.zeros((len(expected), self.width))
        for splits in levels:
            for children in (self.left[splits], self.right[splits]):
                has_expectation = is_leaf[children] | (node_counts[children] > 0)
                expected[children] = np.where(
                    has_expectation, expected[children], expected[splits]
                )
                contributions[children] = contributions[splits]
                contributions[children, self.features[splits]] += (
                    expected[children] - expected[splits]
                )
        return float(expected[self.roots].sum()), contributions


def with_contributions(
    df: DataFrame, background_df: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Add ``prediction`` and its decomposition into ``base_value`` and ``contributions``, in feature order.

    Only per-leaf row counts of ``background_df`` are collected, so driver memory is bounded by the model size.
    """
    nodes = _Nodes(model)

    def count_rows_per_leaf(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(nodes.values), np.int64)
        for batch in batches:
            for leaves in nodes.leaves(batch.columns):
                np.add.at(counts, leaves, 1)
        yield pa.record_batch(
            {"leaf": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    counts_df = background_df.select(model_inputs(model)).mapInArrow(
        count_rows_per_leaf, "leaf bigint, rows bigint"
    )
    leaf_indices, counts = map(
        as_numpy, counts_df.groupBy("leaf").sum("rows").toArrow().columns
    )
    base_value, node_contributions = nodes.credits(
        np.bincount(leaf_indices, counts, len(nodes.values))
    )

    @arrow_udf("prediction double, contributions array<double>")
    def explain(*columns: pa.Array) -> pa.Array:
        predictions = np.zeros(len(columns[0]))
        contributions = np.zeros((len(columns[0]), nodes.width))
        for leaves in nodes.leaves(columns):
            predictions += nodes.values.take(leaves)
            contributions += node_contributions.take(leaves, axis=0)
        contributions[np.abs(contributions) < ZERO_TOLERANCE] = 0
        list_array = pa.FixedSizeListArray.from_arrays(
            contributions.ravel(), nodes.width
        ).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [pa.array(predictions), list_array], ["prediction", "contributions"]
        )

    output_cols = {
        "prediction": col("_explained.prediction"),
        "base_value": snap_to_zero(lit(base_value)),
        "contributions": col("_explained.contributions"),
    }
    return (
        df.withColumn("_explained", explain(*model_inputs(model)))
        .withColumns(output_cols)
        .drop("_explained")
    )
