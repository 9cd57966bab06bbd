"""Task-local pivot partitioning and exact similarity joins for bounded groups of shingle sets.

Sets are rows of an Arrow table with ``set_id``, ``copies``, ``size``, ``shingles`` and ``tags``. A set can be
replicated to several regions. To count each pair once, pairs that share a tag are left to another region.

Jaccard similarity depends only on two sets' sizes and their symmetric difference, so ``shingles`` may also
be delta-encoded against a reference set shared by the whole region.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import Ragged, splitmix64_finalize

PIVOTS = 8
LEAF_SETS = 32
# Split a region only if at most this fraction of its pairwise comparisons remains.
MAX_REMAINING_WORK_RATIO = 0.8
_COLUMN_BATCH_SIZE = 4096


class ChildRegion(NamedTuple):
    """A pivot's region: its id, its members, and each member's home-region flag and distances to all pivots."""

    region: int
    members: pa.Table
    is_home: np.ndarray
    distances: np.ndarray


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``."""
    elements, right_columns = np.unique(right.values, return_inverse=True)
    if left is right:
        left_columns = right_columns
    else:
        left = left.where(np.isin(left.values, elements))
        left_columns = np.searchsorted(elements, left.values)

    def incidence(sets: Ragged, columns: np.ndarray, start: int) -> np.ndarray:
        batch = Ragged(columns - start, sets.offsets).where(
            (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        )
        matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(elements) - start)), np.float32
        )
        matrix[batch.owners, batch.values] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(elements), _COLUMN_BATCH_SIZE):
        sizes += (
            incidence(left, left_columns, start)
            @ incidence(right, right_columns, start).T
        ).astype(np.int64)
    return sizes


def recentre(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """Delta-encode each set against the shingles found in most ``pivots``. Near-duplicates have small deltas."""
    shingles, pivot_counts = np.unique(
        Ragged.from_arrow(pivots["shingles"]).values, return_counts=True
    )
    reference = shingles[2 * pivot_counts > len(pivots)]
    sets = Ragged.from_arrow(members["shingles"])
    deltas = [
        np.setxor1d(row, reference, assume_unique=True)
        for row in np.split(sets.values, sets.offsets[1:-1])
    ]
    return members.set_column(
        members.column_names.index("shingles"), "shingles", pa.array(deltas)
    )


def _difference_and_union_sizes(
    left: pa.Table, right: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise symmetric difference and union sizes. The diagonal is not valid when ``left is right``."""
    left_sets = Ragged.from_arrow(left["shingles"])
    right_sets = Ragged.from_arrow(right["shingles"])
    combined_counts = left_sets.counts[:, None] + right_sets.counts
    if left is right:
        _, inverse, frequencies = np.unique(
            left_sets.values, return_inverse=True, return_counts=True
        )
        left_sets = right_sets = left_sets.where(frequencies[inverse] > 1)
    diff_sizes = combined_counts - 2 * intersection_sizes(left_sets, right_sets)
    return (
        diff_sizes,
        (left["size"].to_numpy()[:, None] + right["size"].to_numpy() + diff_sizes) // 2,
    )


def partition_by_pivots(
    members: pa.Table, pivots: pa.Table, region: int, threshold: Fraction
) -> Iterator[ChildRegion]:
    """Partition ``members`` into the Voronoi regions of ``pivots``, replicating sets near the boundaries.

    A set's home region is that of its nearest pivot. If it is within ``r`` of a set assigned to pivot
    ``p``, the triangle inequality puts ``p`` at most ``2 r`` further away than its own pivot. Each set is
    replicated to lower-indexed regions within that bound, so a linked pair is compared in the
    lower-indexed of its two home regions.
    """
    distances = np.divide(*_difference_and_union_sizes(members, pivots))
    nearest_pivot = distances.argmin(axis=1)
    max_distance = distances.min(axis=1) + 2 * float(1 - threshold) + 1e-9
    child_ids = splitmix64_finalize(
        splitmix64_finalize(np.array([region]).view(np.uint64))
        + np.arange(1, len(pivots) + 1, dtype=np.uint64)
    )
    for pivot_index, child_id in enumerate(child_ids.view(np.int64).tolist()):
        rows = np.flatnonzero(
            (nearest_pivot >= pivot_index) & (distances[:, pivot_index] <= max_distance)
        )
        is_home = nearest_pivot[rows] == pivot_index
        yield ChildRegion(
            child_id,
            _with_tag(members.take(rows), ~is_home, child_id),
            is_home,
            distances[rows],
        )


def link_matrices(
    members: pa.Table, region: int, threshold: Fraction
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Recursively split a region while that reduces comparisons, and yield each leaf with its adjacency matrix."""
    if len(members) > LEAF_SETS:
        hashes = splitmix64_finalize(
            (members["set_id"].to_numpy() ^ region).view(np.uint64)
        )
        children = list(
            partition_by_pivots(
                members, members.take(np.argsort(hashes)[:PIVOTS]), region, threshold
            )
        )
        if (
            sum(len(child.members) ** 2 for child in children)
            <= MAX_REMAINING_WORK_RATIO * len(members) ** 2
        ):
            for child in children:
                if len(child.members):
                    yield from link_matrices(child.members, child.region, threshold)
            return
    (diff_sizes, union_sizes), tags = _difference_and_union_sizes(
        members, members
    ), Ragged.from_arrow(members["tags"])
    adjacency = (
        threshold.denominator * (union_sizes - diff_sizes)
        >= threshold.numerator * union_sizes
    )
    adjacency &= intersection_sizes(tags, tags) == 0
    np.fill_diagonal(adjacency, False)
    yield members, adjacency


def join_region(members: pa.Table, region: int, threshold: Fraction) -> pa.Table:
    """Run a similarity self-join on a region, returning one row per linked set and leaf instead of per pair.

    ``links`` is the number of documents linked to ``set_id`` in that leaf, and ``reaches`` is the
    smallest set id in its connected component within the leaf.
    """
    tables = []
    for leaf, adjacency in link_matrices(members, region, threshold):
        ids = labels = leaf["set_id"].to_numpy()
        while (
            (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = new_labels
        links = adjacency @ leaf["copies"].to_numpy()
        tables.append(
            pa.table(
                {
                    "set_id": ids[links > 0],
                    "reaches": labels[links > 0],
                    "links": links[links > 0],
                }
            )
        )
    return pa.concat_tables(tables)


def _with_tag(members: pa.Table, mask: np.ndarray, tag: int) -> pa.Table:
    tags = Ragged.from_arrow(members["tags"])
    updated_tags = Ragged.from_counts(
        np.insert(tags.values, tags.offsets[1:][mask], tag), tags.counts + mask
    )
    return members.set_column(
        members.column_names.index("tags"), "tags", updated_tags.to_arrow()
    )
