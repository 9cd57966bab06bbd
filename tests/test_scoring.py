"""Scoring must match a reference tree traversal while keeping memory usage low."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np

from panelcast.feature_sets import HOURLY
from panelcast.models import scoring
from panelcast.models.scoring import Scorer
from tests.builders import make_random_model, make_random_tree

MODEL = make_random_model(HOURLY)
FEATURE_VALUES = np.random.default_rng(1).uniform(-1, 25, (len(HOURLY.names), 20_001))


def reference_predict_tree(tree, row):
    node = tree[0]
    while node.feature:
        node = tree[
            (
                node.left_child
                if row[HOURLY.names.index(node.feature)] <= node.threshold
                else node.right_child
            )
        ]
    return node.leaf_value


def test_large_batch_peak_memory_is_under_twice_leaf_values_size():
    trees = [MODEL.trees[0]] * 64
    scorer = Scorer(replace(MODEL, trees=trees, round_numbers=range(64)))
    tracemalloc.start()
    leaf_values = scorer.blocks[0].leaf_values(FEATURE_VALUES)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * leaf_values.nbytes
    expected = [
        64 * reference_predict_tree(trees[0], row) for row in FEATURE_VALUES.T[::100]
    ]
    np.testing.assert_allclose(scorer.predict(FEATURE_VALUES)[::100], expected)


def test_predict_by_tree_handles_multi_word_bitmasks():
    trees = [
        make_random_tree(random.Random(num_leaves), HOURLY, num_leaves)
        for num_leaves in (1, 150, 64, 65)
    ]
    actual = Scorer(
        replace(MODEL, trees=trees, round_numbers=[1, 1, 2, 3])
    ).predict_by_tree(FEATURE_VALUES[:, :600])
    assert [values.tolist() for values in actual] == [
        [reference_predict_tree(tree, row) for row in FEATURE_VALUES.T[:600]]
        for tree in trees
    ]


def test_predict_by_round_bins_large_batch_in_one_pass_and_matches_small_batch(
    monkeypatch,
):
    batch_sizes = []
    original_cuts_below = scoring.cuts_below
    monkeypatch.setattr(
        scoring,
        "cuts_below",
        lambda cuts, values: batch_sizes.append(len(values))
        or original_cuts_below(cuts, values),
    )
    actual = {
        round_no: total[:99].tolist()
        for round_no, total in Scorer(MODEL).predict_by_round(FEATURE_VALUES)
    }
    assert set(batch_sizes) == {FEATURE_VALUES.shape[1]}
    assert actual == {
        round_no: total.tolist()
        for round_no, total in Scorer(MODEL).predict_by_round(FEATURE_VALUES[:, :99])
    }
