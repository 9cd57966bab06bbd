"""Lag-based rolling statistics must match sliding window aggregates and remain cheap to compute."""

import math
import random
import re

import pytest

from panelcast.feature_sets import hourly_feature_set
from panelcast.operators.features import rolling_columns, with_history_features
from panelcast.plans.context import Inputs
from tests.builders import PANEL_SCHEMA, create_df, hour
from tests.compare import to_sorted_tuples


@pytest.mark.parametrize(("rows", "min_values"), [(24, 12), (3, 0), (1, 1), (30, 2)])
def test_rolling_statistics_match_sliding_window(spark, rows, min_values):
    rng = random.Random(1)
    noise = [
        rng.choice([None, 0.0, rng.gauss(0, 1), rng.gauss(5, 1)]) for _ in range(40)
    ]
    values = [
        *noise,
        1e12,
        *noise,
        *[1e11 / 3] * 40,
        *[None] * 40,
        *[0.0] * 40,
        math.inf,
        *noise,
        math.nan,
        *noise,
    ]
    panel_df = create_df(
        spark,
        PANEL_SCHEMA,
        [(1, hour(offset), value) for offset, value in enumerate(values)],
    )
    features = hourly_feature_set(
        price_lags=(), rolling_rows=rows, rolling_min_values=min_values
    )
    (rolling,) = features.rollings
    columns = "measured_at", rolling.count, rolling.mean, rolling.std
    expected = to_sorted_tuples(
        panel_df.withColumns(rolling_columns(rolling)), *columns
    )
    for actual_row, expected_row in zip(
        to_sorted_tuples(with_history_features(panel_df, features), *columns),
        expected,
        strict=True,
    ):
        assert list(actual_row[1:]) == [
            value and pytest.approx(value, rel=1e-12, nan_ok=True)
            for value in expected_row[1:]
        ]


def test_hourly_features_are_computed_once_and_codegen_stays_under_jit_limit(
    spark, odd_tables, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.debug.maxToStringFields", 1000)
    Inputs(spark, odd_tables).hourly.split_table().explain("codegen")
    plan = capsys.readouterr().out
    assert "RowFrame, -24, -1" not in plan and not re.search(
        r"Filter .*(SQRT|SIN|hour)\(", plan
    )
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 7000
