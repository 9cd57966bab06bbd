"""Vectorised bin lookup for many values against a small set of sorted cut points."""

from collections.abc import Sequence

import numpy as np

_MIN_VALUES_IN_STEP = 2048
_MAX_CUTS_COMPARED = 32


def cuts_below(cuts: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Count the ``cuts`` strictly below each value. NaN sorts above every cut.

    Equivalent to ``np.searchsorted``, but avoids its per-value branch mispredictions by using a
    vectorised linear scan when there are few cuts and a branchless binary search otherwise.
    """
    if len(values) < _MIN_VALUES_IN_STEP:
        return np.searchsorted(cuts, values)
    if len(cuts) <= _MAX_CUTS_COMPARED:
        bin_indices = np.full(len(values), len(cuts), np.uint8)
        for cut in cuts:
            bin_indices -= (values <= cut).view(np.uint8)
        return bin_indices.astype(np.intp)
    levels = len(cuts).bit_length()
    padded_cuts = np.append(cuts, np.full(2**levels - len(cuts), np.inf))
    bin_indices = np.zeros(len(values), np.intp)
    for level in reversed(range(levels)):
        is_above = ~(
            values
            <= padded_cuts[2**level - 1 :: 2 ** (level + 1)].take(
                bin_indices, mode="wrap"
            )
        )
        bin_indices += bin_indices
        bin_indices += is_above
    return np.minimum(bin_indices, len(cuts))
