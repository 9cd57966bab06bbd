"""Gradient boosting on packed rows, for training sets that MLlib's estimators cannot keep in memory.

MLlib caches each row several times as JVM objects, totalling hundreds of bytes. A packed row takes one byte per
feature plus twelve bytes. The tree algorithm is the same: at each level, every task sums its residuals per node,
feature and bin, and Spark merges these histograms. Only the smaller child of a split is aggregated; its
sibling's histogram is derived by subtraction from the parent's.

Residuals are summed as integers, and a row's key determines the rounds in which it is sampled. Trees are
therefore independent of both the partitioning and the point at which a fit was interrupted.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from panelcast.models.bins import FeatureBins
from panelcast.models.cuts import cuts_below
from panelcast.models.ensemble import ModelError, Node
from panelcast.models.settings import BoostingSettings
from panelcast.operators.panel import PANEL_KEY

_ROWS_PER_BLOCK = 1 << 16
_BATCHES_PER_BLOCK = 6
_MAX_ROWS_PER_TASK = 4_000_000
_NODES_PER_PASS = 32
_HISTOGRAMS_PER_MERGE = 32
# Small enough for the active histogram cells to fit in the CPU cache and be indexed with 16 bits.
_CELLS_PER_BUNDLE = 1 << 16
# New trees are applied on the fly until that costs about as much as re-caching the rows.
_NODES_PER_REFRESH = 128
# Each cached RDD derives from the last. Restarting from the packed rows truncates the lineage without a checkpoint.
_ROUNDS_PER_LINEAGE = 60
# Blocks are already binary. A serialized storage level would decompress them for every level of every tree.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER

# Residuals are fixed-point, with integer and fractional parts narrow enough for their sums to fit in 64 bits.
_WHOLE_BITS, _FRACTION_BITS = 36, 18
# Summing the fractional parts of at most this many blocks leaves the high bits free for a row count.
_BLOCKS_PER_SUM, _COUNT_SHIFT = 63, 40

Tree = Sequence[Node]


class _Block(NamedTuple):
    """A batch of rows: bin indices per feature, key hashes and current residuals."""

    bins: dict[str, np.ndarray]
    hashes: np.ndarray
    residuals: np.ndarray


class _Sample(NamedTuple):
    """A deterministic row sample for one boosting round, selected by rehashing the key hashes."""

    factor: np.uint32
    offset: np.uint32
    fraction: float

    def of(self, block: _Block) -> np.ndarray:
        return (
            block.hashes * (self.factor | 1) + self.offset
            <= math.ceil(self.fraction * 2**32) - 1
        )


class PackedRows:
    """Complete, materialized feature rows, packed once and reused across fits. Call ``close`` to release them."""

    def __init__(self, rows: DataFrame, bins: FeatureBins):
        self.bins = bins
        row_count, self.largest = rows.agg(
            count("*"), F.max(F.abs(bins.features.target))
        ).first()
        if not math.isfinite(self.largest):
            raise ModelError(
                f"The {bins.features.grain} model cannot learn from a target of {self.largest}"
            )
        self.whole_bits = min(_WHOLE_BITS, 62 - row_count.bit_length())
        self.blocks = _pack(rows, row_count, bins)

    def close(self) -> None:
        self.blocks.cleanShuffleDependencies()

    def boost(
        self, settings: BoostingSettings, prior_trees: Sequence[Tree] = ()
    ) -> Iterator[tuple[Tree, np.ndarray]]:
        """Yield the trees that follow ``prior_trees``, each with its squared-error reduction per feature."""
        trees = list(map(self.bins.on_bins, prior_trees))
        for rounds in batched(
            range(len(trees) + 1, settings.rounds + 1), _ROUNDS_PER_LINEAGE
        ):
            with ExitStack() as stack:
                cached, num_applied = self.blocks, 0
                for round_no in rounds:
                    previous, blocks = cached, cached.map(
                        partial(_update_residuals, trees[num_applied:])
                    )
                    if (
                        cached is self.blocks
                        or sum(map(len, trees[num_applied:])) >= _NODES_PER_REFRESH
                    ):
                        cached, num_applied = blocks.persist(_UNCOMPRESSED), len(trees)
                        stack.callback(cached.unpersist)
                    tree, gains = _grow_tree(
                        blocks, self.bins, settings, round_no, self._unit(trees)
                    )
                    if previous is not cached:
                        previous.unpersist()
                    trees.append(tree)
                    yield self.bins.on_values(tree), gains

    def _unit(self, trees: Sequence[Tree]) -> float:
        """Return a power-of-two unit such that the integer part of every scaled residual fits in ``whole_bits``."""
        bound = self.largest + sum(
            max(abs(node.leaf_value or 0.0) for node in tree) for tree in trees
        )
        return 2.0 ** (math.frexp(bound)[1] - self.whole_bits)


@contextmanager
def _disable_arrow_byte_limit(context: SparkContext) -> Iterator[None]:
    """Disable the Arrow batch byte limit for this thread's RDD jobs. Rows must have a fixed size.

    With any lower limit, Spark recomputes the batch size after every row, which costs more than filling the batch.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = context.getLocalProperty(config_key)
    context.setLocalProperty(config_key, str(2**31 - 1))
    try:
        yield
    finally:
        context.setLocalProperty(config_key, previous_value)


def _pack(rows: DataFrame, row_count: int, bins: FeatureBins) -> RDD:
    """Pack rows into blocks and repartition them evenly to a multiple of the default parallelism."""
    names = bins.features.names
    bin_dtype = np.min_scalar_type(bins.width - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_BLOCK):
            for block in (
                pa.Table.from_batches(chunk)
                .combine_chunks()
                .to_batches(_ROWS_PER_BLOCK)
            ):
                hashes, targets, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in block.columns
                )
                binned = np.array(
                    [
                        cuts_below(bins.cuts[name], col)
                        for name, col in zip(names, columns)
                    ],
                    bin_dtype,
                )
                arrays = {
                    "bins": binned,
                    "hashes": hashes.astype(np.uint32),
                    "targets": targets,
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in arrays.items()}
                )

    def unpack(row: Row) -> _Block:
        binned = np.frombuffer(row.bins, bin_dtype).reshape(len(names), -1)
        return _Block(
            dict(zip(names, binned)),
            np.frombuffer(row.hashes, np.uint32),
            np.frombuffer(row.targets),
        )

    context = rows.sparkSession.sparkContext
    cores = context.defaultParallelism
    input_df = rows.select(
        xxhash64(*PANEL_KEY),
        *(F.col(n).cast("double") for n in (bins.features.target, *names)),
    )
    packed_df = input_df.mapInArrow(pack, "bins binary, hashes binary, targets binary")
    with _disable_arrow_byte_limit(context):
        return packed_df.repartition(
            cores * math.ceil(row_count / cores / _MAX_ROWS_PER_TASK)
        ).rdd.map(unpack)


def _iter_leaf_masks(
    tree: Tree, block: _Block, sample_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf's node index and a mask of the rows in ``sample_mask`` that reach it."""
    stack = [(0, sample_mask)]
    while stack:
        node_id, mask = stack.pop()
        node = tree[node_id]
        if node.feature is None:
            yield node_id, mask
        else:
            left_mask = mask & (block.bins[node.feature] <= node.threshold)
            stack += [
                (node.left_child, left_mask),
                (node.right_child, mask ^ left_mask),
            ]


def _leaf_indices(tree: Tree, block: _Block, node_id: int = 0) -> np.ndarray:
    """Return the index of the leaf that each row reaches, starting from ``node_id``."""
    node = tree[node_id]
    if node.feature is None:
        return np.array(node_id, np.min_scalar_type(len(tree)))
    left = _leaf_indices(tree, block, node.left_child)
    right = _leaf_indices(tree, block, node.right_child)
    # Equivalent to ``np.where``, but avoids a branch per row.
    return (block.bins[node.feature] <= node.threshold).view(np.uint8) * (
        left ^ right
    ) ^ right


def _update_residuals(trees: Sequence[Tree], block: _Block) -> _Block:
    residuals = block.residuals
    for tree in trees:
        leaf_values = np.array([node.leaf_value or 0.0 for node in tree])
        residuals = residuals - leaf_values.take(
            _leaf_indices(tree, block), mode="wrap"
        )
    return block._replace(residuals=residuals)


def _bundle_features(bins: FeatureBins, num_leaves: int) -> list[dict[str, int]]:
    """Group features into ``{name: bin count}`` bundles, each small enough to share one joint histogram."""
    bundles = [{}]
    for name in sorted(bins.features.names, key=lambda name: len(bins.cuts[name])):
        num_bins = len(bins.cuts[name]) + 1
        if (
            bundles[-1]
            and num_leaves * math.prod(bundles[-1].values()) * num_bins
            > _CELLS_PER_BUNDLE
        ):
            bundles.append({})
        bundles[-1][name] = num_bins
    return bundles


def _joint_bins(block: _Block, bundle: dict[str, int]) -> np.ndarray:
    first, *others = bundle
    joint_indices = block.bins[first]
    for name in others:
        joint_indices = joint_indices * np.uint16(bundle[name]) + block.bins[name]
    return joint_indices


def _build_histograms(
    blocks: RDD,
    bins: FeatureBins,
    tree: Tree,
    leaf_ids: Sequence[int],
    sample: _Sample,
    unit: float,
) -> np.ndarray:
    """Build a histogram of the sampled rows, by feature and bin, for each leaf in ``leaf_ids``.

    Each cell holds the row count and the sums of the residuals' integer and fractional parts. Low-cardinality
    features, such as calendar features, share a joint histogram that is marginalized afterwards.
    """
    names = bins.features.names
    num_bins = bins.width
    bundles = _bundle_features(bins, len(leaf_ids))
    sizes = [math.prod(bundle.values()) for bundle in bundles]

    def aggregate_blocks(chunk: Iterator[_Block]) -> np.ndarray:
        joint_histograms = [
            np.zeros((2, len(leaf_ids) * size), np.int64) for size in sizes
        ]
        for block in chunk:
            by_leaf = {
                i: np.flatnonzero(mask)
                for i, mask in _iter_leaf_masks(tree, block, sample.of(block))
                if i in leaf_ids
            }
            row_ids = np.concatenate([by_leaf[i] for i in leaf_ids])
            counts = [len(by_leaf[i]) for i in leaf_ids]
            leaves = np.repeat(
                np.arange(
                    len(leaf_ids), dtype=np.min_scalar_type(len(leaf_ids) * max(sizes))
                ),
                counts,
            )
            scaled = block.residuals.take(row_ids, mode="wrap") / unit
            integer_part = np.floor(scaled)
            fraction_and_count = (
                np.rint((scaled - integer_part) * 2**_FRACTION_BITS).astype(np.int64)
                + 2**_COUNT_SHIFT
            )
            integer_part = integer_part.astype(np.int64)
            for bundle, size, (integer_sums, fraction_sums) in zip(
                bundles, sizes, joint_histograms
            ):
                cells = (
                    leaves * size
                    + _joint_bins(block, bundle).take(row_ids, mode="wrap")
                ).astype(np.intp)
                np.add.at(integer_sums, cells, integer_part)
                np.add.at(fraction_sums, cells, fraction_and_count)
        totals = np.zeros((3, len(names), len(leaf_ids), num_bins), np.int64)
        for bundle, histogram in zip(bundles, joint_histograms):
            grid = histogram.reshape(2, len(leaf_ids), *bundle.values())
            for axis, name in enumerate(bundle, start=2):
                other_axes = tuple(
                    other for other in range(2, grid.ndim) if other != axis
                )
                totals[1:, names.index(name), :, : bundle[name]] = grid.sum(other_axes)
        totals[0], totals[2] = np.divmod(totals[2], 2**_COUNT_SHIFT)
        return totals

    def aggregate_partition(partition: Iterator[_Block]) -> Iterator[np.ndarray]:
        partials = (
            aggregate_blocks(chain([first], islice(partition, _BLOCKS_PER_SUM - 1)))
            for first in partition
        )
        yield sum(
            partials, np.zeros((3, len(names), len(leaf_ids), num_bins), np.int64)
        )

    depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE)), 1
    )
    return np.moveaxis(
        blocks.mapPartitions(aggregate_partition).treeReduce(np.add, depth), 2, 0
    )


def _mean(sums: np.ndarray) -> np.ndarray:
    counts, integer_sums, fraction_sums = sums
    return (integer_sums + fraction_sums / 2**_FRACTION_BITS) / np.maximum(counts, 1)


def _grow_tree(
    blocks: RDD,
    bins: FeatureBins,
    settings: BoostingSettings,
    round_no: int,
    unit: float,
) -> tuple[Tree, np.ndarray]:
    """Fit one tree on bin indices and return it with its feature gains. As in MLlib, the first round has weight 1."""
    names = bins.features.names
    rng = np.random.default_rng([settings.seed % 2**64, round_no])
    sample = _Sample(
        *rng.integers(2**32, size=2, dtype=np.uint32), settings.row_fraction
    )
    gradient_scale, weight = (unit, 1.0) if round_no == 1 else (2 * unit, settings.step)
    tree = [Node()]
    feature_gains = np.zeros(len(names))
    # Maps each leaf to be aggregated next to its sibling and their parent's histogram.
    pending = {0: None}
    for _ in range(max(settings.depth, 1)):
        histograms = {}
        for leaf_ids in batched(pending, _NODES_PER_PASS):
            histograms.update(
                zip(
                    leaf_ids,
                    _build_histograms(blocks, bins, tree, leaf_ids, sample, unit),
                )
            )
        if 0 in histograms:
            tree[0] = Node(
                leaf_value=float(_mean(histograms[0][:, 0].sum(axis=1)))
                * gradient_scale
                * weight
            )
        else:
            histograms |= {
                sibling: parent - histograms[node_id]
                for node_id, (sibling, parent) in pending.items()
            }
        pending = {}
        for node_id in sorted(histograms) if settings.depth else ():
            left = histograms[node_id].cumsum(axis=2)
            right = left[:, :, -1:] - left
            gains = (
                (_mean(left) - _mean(right)) ** 2
                * left[0]
                * right[0]
                / np.maximum(left[0] + right[0], 1)
            )
            gains[np.minimum(left[0], right[0]) < settings.min_leaf_rows] = 0
            gains[
                rng.permutation(len(names))[
                    math.ceil(settings.feature_fraction * len(names)) :
                ]
            ] = 0
            feature, cut = divmod(int(gains.argmax()), bins.width)
            if gains[feature, cut] > 0:
                feature_gains[feature] += gains[feature, cut] * gradient_scale**2
                child_stats, children = (
                    left[:, feature, cut],
                    right[:, feature, cut],
                ), (len(tree), len(tree) + 1)
                tree[node_id] = Node(names[feature], cut, *children)
                tree += [
                    Node(leaf_value=float(_mean(stats)) * gradient_scale * weight)
                    for stats in child_stats
                ]
                smaller, larger = (
                    children
                    if child_stats[0][0] <= child_stats[1][0]
                    else children[::-1]
                )
                pending[smaller] = larger, histograms[node_id]
    return tree, feature_gains
