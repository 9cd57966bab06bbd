"""Tokenize text by finding all vocabulary pieces with a suffix array, then relaxing them as lattice edges.

Texts are arrays of code points plus one, which reserves 0 for text separators and piece padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from panelcast.llm.arrays import code_points, counts_to_offsets, concat_ranges

_MEMO_BITS = 21


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return text positions sorted by their next ``depth`` symbols, using prefix doubling."""
    symbol_ranks = np.cumsum(np.bincount(symbols) > 0)
    ranks = symbol_ranks[symbols]
    base = int(symbol_ranks[-1]) + 1
    prefix_length = 1
    while prefix_length < depth:
        if base * base >= 1 << 63:
            unique_ranks, ranks = np.unique(ranks, return_inverse=True)
            base = len(unique_ranks)
        ranks = (
            ranks * base
            + np.append(ranks[prefix_length:], np.zeros(prefix_length, np.int64))[
                : len(ranks)
            ]
        )
        base = base * base
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)


@dataclass(frozen=True)
class Pieces:
    """Vocabulary pieces as sorted rows of padded ``symbols``, with their ``ids`` and ``lengths`` indexed by id."""

    symbols: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    unknown: int

    @classmethod
    def from_vocabulary(
        cls, ids: dict[str, int], vocab_size: int, unknown_id: int
    ) -> "Pieces":
        sorted_pieces = sorted(ids)
        max_length = max(map(len, ids))
        piece_ids = np.array([ids[piece] for piece in sorted_pieces])
        lengths = np.ones(vocab_size, np.int64)
        lengths[piece_ids] = list(map(len, sorted_pieces))
        symbols = np.zeros((len(sorted_pieces), max_length), np.uint32)
        symbols[np.arange(max_length) < lengths[piece_ids, None]] = (
            code_points("".join(sorted_pieces)) + 1
        )
        return cls(symbols, piece_ids, lengths, unknown_id)

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece occurrence. Out-of-vocabulary symbols get the ``unknown`` id."""
        max_length = self.symbols.shape[1]
        padded = np.append(text, np.zeros(max_length, np.uint32))
        order = suffix_array(padded, max_length)
        order = order[order < len(text)]
        suffixes = np.ndarray(len(text), f"U{max_length}", padded, strides=(4,))[order]
        upper_bounds = np.where(self.symbols > 0, self.symbols, np.uint32(0x7FFFFFFF))
        first = np.searchsorted(suffixes, self.symbols.view(f"U{max_length}").ravel())
        counts = (
            np.searchsorted(
                suffixes, upper_bounds.view(f"U{max_length}").ravel(), side="right"
            )
            - first
        )
        starts = order[concat_ranges(first, counts)]
        ids = np.repeat(self.ids, counts)

        is_unknown = np.ones(len(text), bool)
        is_unknown[starts[np.repeat(self.lengths[self.ids] == 1, counts)]] = False
        unknown_starts = np.flatnonzero(is_unknown)
        return np.append(starts, unknown_starts), np.append(
            ids, np.full(len(unknown_starts), self.unknown)
        )


class Lattice:
    """All occurrences of pieces in a text, as edges between positions.

    Positions that no edge spans split the text into independent segments. Edges are sorted by their end
    offset within the segment, so each round relaxes one position in every segment at once.
    """

    def __init__(self, text: np.ndarray, pieces: Pieces):
        self.size = len(text) + 1
        self._lengths = pieces.lengths
        starts, ids = pieces.occurrences(text)
        ends = starts + pieces.lengths[ids]
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=self.size)
            - np.bincount(ends, minlength=self.size)
        )
        self.is_cut = span_counts == 0
        positions = np.arange(self.size)
        depths = positions[1:] - np.maximum.accumulate(positions * self.is_cut)[:-1]
        depths = depths.astype(np.min_scalar_type(depths.max()))[ends - 1]
        order = np.argsort(depths, kind="stable")
        self._starts = starts[order]
        self._ids = ids[order]
        self._bounds = counts_to_offsets(np.bincount(depths)[1:])

    def rounds(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield edge starts, ends and ids in topological order, so each round depends only on earlier rounds."""
        for low, high in pairwise(self._bounds):
            starts = self._starts[low:high]
            ids = self._ids[low:high]
            yield starts, starts + self._lengths[ids], ids

    def trace_back(self, last_piece: np.ndarray) -> np.ndarray:
        """Return the sorted end positions of the pieces on the path, given the piece id ending at each position."""
        on_path = np.zeros(self.size, bool)
        ends = np.flatnonzero(self.is_cut)[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~self.is_cut[ends]]
        return np.flatnonzero(on_path)


@dataclass(frozen=True)
class BestScore:
    """Edge relaxation for unigram models: select the path with the highest sum of ``scores`` (Viterbi)."""

    scores: np.ndarray

    def relax(self, lattice: Lattice) -> np.ndarray:
        best_scores = np.zeros(lattice.size)
        last_piece = np.zeros(lattice.size, np.int64)
        for starts, ends, ids in lattice.rounds():
            path_scores = (
                np.where(lattice.is_cut[starts], 0, best_scores[starts])
                + self.scores[ids]
            )
            order = np.lexsort([starts, -path_scores, ends])
            best_edges = order[np.diff(ends[order], prepend=-1) > 0]
            best_scores[ends[best_edges]], last_piece[ends[best_edges]] = (
                path_scores[best_edges],
                ids[best_edges],
            )
        return last_piece


class MergeOrder:
    """Edge relaxation for byte-pair encoding (BPE) models, whose scores are merge priorities and are not additive.

    A path is the BPE encoding if and only if every pair of adjacent pieces, encoded on its own, yields the
    same two pieces (Berglund and van der Merwe, 2023). Each position is therefore reached by the unique edge
    that is compatible with the preceding edge.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        max_steps = max(map(len, ids))
        # For each piece and merge step: the ids of its first and last parts, and the score of the next merge.
        self._first, self._last = np.full((2, self._size, max_steps), -1, np.int32)
        self._next_score = np.full((self._size, max_steps), -np.inf, np.float32)
        piece_scores = {piece: float(scores[idx]) for piece, idx in ids.items()}
        self.reachable = {
            piece: idx
            for piece, idx in ids.items()
            if self._record_merges(piece, ids, piece_scores)
        }
        merges = sorted(
            (ids[piece[:split]] * self._size + ids[piece[split:]], score)
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._merge_keys = np.array([*(key for key, _ in merges), self._size**2])
        self._merge_scores = np.array(
            [*(score for _, score in merges), -np.inf], np.float32
        )

    def relax(self, lattice: Lattice) -> np.ndarray:
        last_piece = np.zeros(lattice.size, np.int64)
        for starts, ends, ids in lattice.rounds():
            is_compatible = (
                self._compatible(last_piece[starts] * self._size + ids)
                | lattice.is_cut[starts]
            )
            last_piece[ends[is_compatible]] = ids[is_compatible]
        return last_piece

    def _record_merges(
        self, piece: str, ids: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record the merge sequence for a piece's characters and return whether it produces that piece."""
        piece_id, parts = ids[piece], list(piece)
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            pair_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            if max(pair_scores, default=-np.inf) == -np.inf:
                break
            best_idx = pair_scores.index(max(pair_scores))
            self._next_score[piece_id, step] = pair_scores[best_idx]
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return len(parts) == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """A direct-mapped cache of pair keys, each with its compatibility flag in the lowest bit."""
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def _compatible(self, pairs: np.ndarray) -> np.ndarray:
        slots = (pairs * 0x9E3779B1 >> 11) & ((1 << _MEMO_BITS) - 1)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = self._memo[slots[misses]] = (
                2 * new_pairs + self._stay_apart(new_pairs)
            )[inverse]
        return (entries & 1).astype(bool)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order and return True where no merge crosses the piece boundary."""
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left, right = (
            piece_ids * self._first.shape[1]
            for piece_ids in np.divmod(pairs, self._size)
        )
        while len(pending):
            left_ids = self._last.take(left).astype(np.int64)
            right_ids = self._first.take(right)
            keys = np.where(
                (left_ids < 0) | (right_ids < 0),
                self._size**2,
                left_ids * self._size + right_ids,
            )
            merge_idx = np.searchsorted(self._merge_keys, keys)
            boundary_score = np.where(
                self._merge_keys[merge_idx] == keys,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[pending[is_merged]] = False
            active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            step_left = left_score >= right_score
            pending = pending[active]
            left = (left + step_left)[active]
            right = (right + ~step_left)[active]
        return is_compatible
