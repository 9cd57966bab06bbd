"""Score tree ensembles on Arrow batches.

Tree traversal costs one branch per level and row. Following QuickScorer (Lucchese et al., 2015),
each leaf is instead one bit: a feature value maps to a bitmask of reachable leaves, and ANDing the masks
of all features leaves one bit set per tree. This scores up to 64 trees with a few array operations.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelcast.feature_sets import FeatureSet
from panelcast.models.cuts import cuts_below
from panelcast.models.ensemble import Node, TreeEnsemble
from panelcast.sources.scratch import materialize

_LEAVES_PER_WORD = 64
_WORDS_PER_BLOCK = 64
_ROW_BATCH_SIZE = 10_000
# Small enough for a block's bitmasks for these rows to fit in the CPU cache.
_ROWS_PER_LOOKUP = 512

# A leaf's value and the per-feature bounds of the rows that reach it: lower < value <= upper.
Leaf = tuple[float, np.ndarray, np.ndarray]


def _leaves(tree: Sequence[Node], names: Sequence[str]) -> list[Leaf]:
    leaves = []
    stack = [(0, np.full(len(names), -np.inf), np.full(len(names), np.inf))]
    while stack:
        node_id, lower, upper = stack.pop()
        node = tree[node_id]
        if node.feature is None:
            leaves.append((node.leaf_value, lower, upper))
            continue
        feature = names.index(node.feature)
        left_upper = upper.copy()
        right_lower = lower.copy()
        left_upper[feature] = min(upper[feature], node.threshold)
        right_lower[feature] = max(lower[feature], node.threshold)
        stack += [
            (node.left_child, lower, left_upper),
            (node.right_child, right_lower, upper),
        ]
    return leaves


class _Block:
    """Lookup tables for consecutive 64-bit words, each representing up to 64 leaves of one tree."""

    def __init__(self, words: Sequence[Sequence[Leaf]], feature_count: int):
        lower = np.full((feature_count, len(words), _LEAVES_PER_WORD), np.inf)
        upper = lower.copy()
        # The extra slot holds zero, for words with no matching leaf.
        self.values = np.zeros((len(words), _LEAVES_PER_WORD + 1))
        for word, leaves in enumerate(words):
            for bit, leaf in enumerate(leaves):
                self.values[word, bit], lower[:, word, bit], upper[:, word, bit] = leaf
        self.cuts = [
            np.unique(bounds[np.isfinite(bounds)])
            for bounds in np.hstack([lower, upper])
        ]
        self.masks = []
        for cuts, low, high in zip(self.cuts, lower, upper):
            upper_edges = np.append(cuts, np.inf)[:, None, None]
            reachable = np.packbits(
                (low < upper_edges) & (upper_edges <= high), axis=2, bitorder="little"
            )
            self.masks.append(reachable.view("<u8")[:, :, 0])

    def leaf_values(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        binned_columns = [
            cuts_below(cuts, column) for column, cuts in zip(columns, self.cuts)
        ]
        result = np.empty((len(columns[0]), len(self.values)))
        word_offsets = np.arange(len(self.values)) * (_LEAVES_PER_WORD + 1)
        for start in range(0, len(result), _ROWS_PER_LOOKUP):
            rows = slice(start, start + _ROWS_PER_LOOKUP)
            reachable = np.full(result[rows].shape, ~np.uint64(0))
            for bin_indices, masks in zip(binned_columns, self.masks):
                reachable &= masks.take(bin_indices[rows], axis=0)
            result[rows] = self.values.take(
                np.bitwise_count(reachable - np.uint64(1)) + word_offsets
            )
        return result


class Scorer:
    """Scores an ensemble on NumPy columns, which must be in the model's feature order."""

    def __init__(self, model: TreeEnsemble):
        names = model.features.names
        words, last_word_by_round, self.tree_ends = [], {}, set()
        for tree, round_no in zip(model.trees, model.round_numbers):
            leaves = _leaves(tree, names)
            words += [
                leaves[i : i + _LEAVES_PER_WORD]
                for i in range(0, len(leaves), _LEAVES_PER_WORD)
            ]
            last_word_by_round[round_no] = len(words) - 1
            self.tree_ends.add(len(words) - 1)
        self.round_ending_at = {
            word: round_no for round_no, word in last_word_by_round.items()
        }
        block_offsets = range(0, len(words), _WORDS_PER_BLOCK)
        self.blocks = [
            _Block(words[i : i + _WORDS_PER_BLOCK], len(names)) for i in block_offsets
        ]

    def predict(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the predictions of the full ensemble."""
        return sum(values.sum(axis=1) for values in self._leaf_values(columns))

    def predict_by_round(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each boosting round's number and the cumulative predictions through that round."""
        total = 0.0
        words = (word for values in self._leaf_values(columns) for word in values.T)
        for index, word in enumerate(words):
            total = total + word
            if index in self.round_ending_at:
                yield self.round_ending_at[index], total

    def predict_by_tree(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one array per tree."""
        tree_values = 0.0
        for index, word in enumerate(
            word for values in self._leaf_values(columns) for word in values.T
        ):
            tree_values = tree_values + word
            if index in self.tree_ends:
                yield tree_values
                tree_values = 0.0

    def _leaf_values(self, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        filled = [np.where(np.isnan(column), 0.0, column) for column in columns]
        return (block.leaf_values(filled) for block in self.blocks)


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array; numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def model_inputs(model: TreeEnsemble) -> list[Column]:
    return [col(name).cast("double") for name in model.features.names]


def prediction(model: TreeEnsemble) -> Column:
    """Return a column that scores each row from its feature columns."""
    scorer = Scorer(model)

    @arrow_udf("double")
    def score_trees(*columns: pa.Array) -> pa.Array:
        return pa.array(scorer.predict([as_numpy(column) for column in columns]))

    return score_trees(*model_inputs(model))


def prediction_in_order(model: TreeEnsemble) -> Column:
    """Like ``prediction``, but sum the trees sequentially to match the training-time sums bit for bit."""
    scorer = Scorer(model)

    @arrow_udf("double")
    def add_trees(*columns: pa.Array) -> pa.Array:
        ((_, total),) = deque(
            scorer.predict_by_round([as_numpy(column) for column in columns]), maxlen=1
        )
        return pa.array(total)

    return add_trees(*model_inputs(model))


def predict_by_key(
    rows: DataFrame,
    trees: DataFrame,
    features: FeatureSet,
    key: str,
    passthrough_cols: Sequence[str],
    num_salts: int,
) -> DataFrame:
    """Score each row with its key's model in one pass, returning ``key``, ``passthrough_cols`` and ``prediction``.

    ``trees`` holds any number of models as rows, identified by ``key``; rows without a model are dropped.
    Each key is salted into ``num_salts`` buckets, and its model is replicated to the non-empty ones.
    """
    salted_df = rows.withColumn(
        "_part", pmod(xxhash64(*features.names), lit(num_salts))
    )
    models_df = trees.select(key, "round_no", "nodes").join(
        materialize(salted_df.select(key, "_part").distinct()), key
    )
    schema = StructType([*rows.select(key, *passthrough_cols).schema]).add(
        "prediction", "double"
    )

    def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
        if not len(model):
            return group.select([key, *passthrough_cols])[:0].append_column(
                "prediction", pa.array([], pa.float64())
            )
        model = model.sort_by("round_no")
        nodes = [[Node(**node) for node in tree] for tree in model["nodes"].to_pylist()]
        scorer = Scorer(TreeEnsemble(features, nodes, model["round_no"].to_pylist()))
        predictions = [
            scorer.predict(
                [as_numpy(batch[name]).astype(float) for name in features.names]
            )
            for batch in group.to_batches(_ROW_BATCH_SIZE)
        ]
        return group.select([key, *passthrough_cols]).append_column(
            "prediction", predictions
        )

    return (
        salted_df.groupBy(key, "_part")
        .cogroup(models_df.groupBy(key, "_part"))
        .applyInArrow(score_group, schema)
    )


def errors_by_round(
    rows: DataFrame, model: TreeEnsemble, splits: Sequence[str]
) -> DataFrame:
    """Compute ``<split>_mae`` after each boosting round; null for an empty split.

    Errors are pre-aggregated per batch to avoid materializing a record per row and round.
    """
    scorer = Scorer(model)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_ids, actual, *columns = map(as_numpy, batch.columns)
            rows_by_split = {
                name: np.flatnonzero(split_ids == i)
                for i, name in enumerate(splits, start=1)
            }
            sums = []
            for round_no, predicted in scorer.predict_by_round(columns):
                errors = np.abs(predicted - actual)
                sums += [
                    (round_no, name, errors.take(ids).sum(), len(ids))
                    for name, ids in rows_by_split.items()
                ]
            yield pa.record_batch(
                list(zip(*sums)), names=["round_no", "split", "error", "rows"]
            )

    def mean_error(split: str) -> Column:
        error, count = (
            F.sum(when(col("split") == split, col(name))) for name in ("error", "rows")
        )
        return try_divide(error, count).alias(f"{split}_mae")

    split_id = array_position(lit(list(splits)), col("split"))
    partial_sums_df = rows.select(
        split_id, model.features.target, *model_inputs(model)
    ).mapInArrow(sum_errors, "round_no bigint, split string, error double, rows bigint")
    rounds_df = rows.sparkSession.createDataFrame(
        pa.table({"round_no": list(model.round_numbers)})
    )
    errors_df = partial_sums_df.unionByName(rounds_df, allowMissingColumns=True)
    return errors_df.groupBy(col("round_no").cast("int").alias("round_no")).agg(
        *map(mean_error, splits)
    )
