"""Test that a trained backtest computes, shuffles and stores only what fitting and forecasting require."""

import random

import numpy as np
import pytest

from panelcast.feature_sets import HOURLY
from panelcast.models import packed
from panelcast.operators.panel import trim_history
from panelcast.plans.context import Inputs
from tests.builders import (
    PANEL_SCHEMA,
    create_df,
    hour,
    make_random_tree,
    make_panel_rows,
    reference_predict,
)
from tests.compare import assert_same_rows
from tests.work import measured


def test_stored_features_shuffle_panel_once(spark, odd_tables, no_broadcasts):
    inputs = Inputs(spark, odd_tables)
    history = inputs.hourly_for_training.stored()
    with measured(spark) as metrics:
        stored = history.stored_split_table()
    assert metrics.rows_shuffled <= history.rows.count() + inputs.prices.count()
    assert_same_rows(stored, inputs.hourly.split_table())


def test_trimming_panel_by_row_count_matches_trimming_by_hour_count(spark):
    sparse_rows = [(2, hour(offset), 1.0) for offset in range(0, 4000, 400)]
    panel = create_df(
        spark,
        PANEL_SCHEMA,
        [
            *make_panel_rows(1, [1.0] * 4000),
            *sparse_rows,
            *make_panel_rows(3, [None] * 1500),
        ],
    )
    assert_same_rows(
        trim_history(panel, hour(3990), 4, is_panel=True),
        trim_history(panel, hour(3990), 4),
    )


@pytest.mark.parametrize("leaves", [1, 2, 64, 300])
def test_update_residuals_subtracts_leaf_value_from_each_packed_row(leaves):
    tree = make_random_tree(random.Random(leaves), HOURLY, leaves)
    features = np.random.default_rng(1).integers(
        25, size=(len(HOURLY.names), 200), dtype=np.uint8
    )
    block = packed._Block(
        dict(zip(HOURLY.names, features)), np.zeros(200, np.uint32), np.zeros(200)
    )
    expected = [
        -reference_predict([tree], dict(zip(HOURLY.names, row))) for row in features.T
    ]
    assert packed._update_residuals([tree], block).residuals.tolist() == expected
