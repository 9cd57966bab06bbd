import random
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import rand

from panelcast.feature_sets import HOURLY, MONTHLY, hourly_feature_set
from panelcast.models.ensemble import ModelError, Node, TreeEnsemble
from panelcast.models.scoring import Scorer
from panelcast.operators.history import HourlyHistory, MonthlyHistory
from panelcast.operators.panel import sum_by_month
from panelcast.operators.recursion import forecast_recursively
from tests.builders import (
    PANEL_SCHEMA,
    PRICES_SCHEMA,
    make_passthrough_model,
    create_df,
    hour,
    make_random_model,
    make_panel_rows,
    reference_predict,
)
from tests.compare import to_sorted_tuples


def hourly(spark, rows, prices=(), **options):
    return HourlyHistory(
        rows=create_df(spark, PANEL_SCHEMA, rows),
        prices=create_df(spark, PRICES_SCHEMA, prices),
        **options
    )


def collect_predictions(forecast_df):
    return [row[-1] for row in to_sorted_tuples(forecast_df)]


@pytest.fixture(scope="module")
def ragged(spark):
    """Hourly history with incomplete prices and four series: long with nulls, sparse, discontinued and new."""
    rng = random.Random(5)
    values = [rng.choices([rng.uniform(0, 25), None], [9, 1])[0] for _ in range(200)]
    rows = (
        make_panel_rows(1, values)
        + make_panel_rows(2, values)[::3]
        + make_panel_rows(3, values[:60])
        + make_panel_rows(4, [None, 3], 198)
    )
    return hourly(
        spark,
        rows,
        [(hour(offset), rng.uniform(-5, 30)) for offset in range(220) if offset % 9],
    )


def test_bitmask_scoring_matches_tree_traversal():
    model = make_random_model(HOURLY, [1, 2, 64, 65, 200, *[12] * 70])
    rng = random.Random(1)
    splits = [node for tree in model.trees for node in tree if node.feature]
    thresholds = {
        name: [node.threshold for node in splits if node.feature == name]
        for name in HOURLY.names
    }
    rows = [
        {
            name: rng.choice([None, -1e9, 1e9, *rng.sample(thresholds[name], 5)])
            for name in HOURLY.names
        }
        for _ in range(300)
    ]
    columns = [
        np.array([row[name] for row in rows], dtype=float) for name in HOURLY.names
    ]
    scorer = Scorer(model)
    assert scorer.predict(columns) == pytest.approx(
        [reference_predict(model.trees, row) for row in rows]
    )
    by_round = dict(scorer.predict_by_round(columns))
    assert list(by_round) == list(model.round_numbers)
    for round_no in (1, 4, 5, 70):
        assert by_round[round_no] == pytest.approx(
            [reference_predict(model.trees[:round_no], row) for row in rows]
        )


def test_rejects_models_with_unknown_features_or_no_trees(spark):
    with pytest.raises(ModelError, match="temperature"):
        TreeEnsemble(
            HOURLY,
            [
                [
                    Node("temperature", 0.0, 1, 2),
                    Node(leaf_value=0.0),
                    Node(leaf_value=1.0),
                ]
            ],
            [1],
        )
    with pytest.raises(ModelError, match="monthly"):
        TreeEnsemble.from_rows(make_random_model(HOURLY).to_rows(spark), MONTHLY)


def test_model_round_trips_through_dataframe(spark):
    model = make_random_model(HOURLY)
    assert (
        TreeEnsemble.from_rows(model.to_rows(spark).orderBy(rand(1)), HOURLY) == model
    )


def test_predictions_are_used_as_lags_for_later_steps(spark):
    forecast_df = hourly(spark, make_panel_rows(1, range(1, 169))).forecast(
        make_passthrough_model(HOURLY, "lag_24")
    )
    assert collect_predictions(forecast_df) == [*range(145, 169)] * 2


def test_yearly_lag_falls_back_to_last_month_for_short_series(spark):
    history = MonthlyHistory(
        rows=sum_by_month(
            create_df(spark, PANEL_SCHEMA, [(1, datetime(2024, 11, 5), 10)])
        )
    )
    forecast_df = history.forecast(make_passthrough_model(MONTHLY, "lag_12m", plus=1))
    assert collect_predictions(forecast_df) == [*range(11, 22), 11]
    assert to_sorted_tuples(forecast_df, "measured_at")[:2] == [
        (datetime(2024, 12, 1),),
        (datetime(2025, 1, 1),),
    ]


def test_missing_last_total_is_imputed_with_global_median(spark):
    totals_df = create_df(
        spark,
        PANEL_SCHEMA,
        [
            (group_id, datetime(2024, 9, 1), total)
            for group_id, total in enumerate([None, 10, 30, 90])
        ],
    )
    history = MonthlyHistory(
        rows=totals_df.withColumnRenamed("consumption", MONTHLY.target)
    )
    forecast_df = history.forecast(make_passthrough_model(MONTHLY, "lag_1m", plus=1))
    assert collect_predictions(forecast_df.where("group_id = 0")) == [*range(31, 43)]


def test_missing_last_total_is_imputed_with_explicit_fill_value(spark):
    totals_df = create_df(spark, PANEL_SCHEMA, [(1, datetime(2024, 9, 1), None)])
    history = MonthlyHistory(
        rows=totals_df.withColumnRenamed("consumption", MONTHLY.target)
    )
    origins = history.origins()
    model = make_passthrough_model(MONTHLY, "lag_1m", plus=1)
    forecast_df = forecast_recursively(
        history.trails(origins), history.horizon(origins), model, missing_lag=40
    )
    assert collect_predictions(forecast_df) == [*range(41, 53)]


def test_missing_prices_default_to_zero_unless_filled_from_previous_day(spark):
    history = hourly(
        spark,
        make_panel_rows(1, [1] * 30),
        [(hour(7), 70), (hour(30), 30), (hour(56), 56)],
    )
    model = make_passthrough_model(HOURLY, "eur_per_mwh")

    def get_nonzero_predictions(forecast_df):
        return {
            step: value
            for step, value in enumerate(collect_predictions(forecast_df), start=1)
            if value
        }

    assert get_nonzero_predictions(history.forecast(model)) == {1: 30, 27: 56}
    filled_df = replace(history, fill_prices=True).forecast(model)
    assert get_nonzero_predictions(filled_df) == {1: 30, 2: 70, 25: 30, 26: 70, 27: 56}


@pytest.mark.parametrize(
    "features", [HOURLY, hourly_feature_set((2, 5), (7,), 6, 3, horizon=10)]
)
def test_forecast_features_match_training_features(ragged, features):
    history = replace(ragged, features=features)
    model = make_random_model(features)
    extended_df = history.rows.unionByName(
        history.forecast(model), allowMissingColumns=True
    )
    feature_rows = (
        replace(history, rows=extended_df)
        .with_features()
        .where("step IS NOT NULL")
        .collect()
    )
    assert len(feature_rows) == 4 * features.horizon
    assert [row.consumption for row in feature_rows] == pytest.approx(
        [reference_predict(model.trees, row) for row in feature_rows]
    )


def test_single_group_short_horizon_forecast_matches_prefix_of_full_forecast(ragged):
    model = make_random_model(HOURLY)
    group_history = replace(
        ragged,
        rows=ragged.rows.where("group_id = 3"),
        features=replace(HOURLY, horizon=5),
    )
    expected_df = ragged.forecast(model).where("group_id = 3 AND step <= 5")
    assert to_sorted_tuples(
        group_history.forecast(model, ragged.origins())
    ) == to_sorted_tuples(expected_df)


def test_multi_origin_forecast_does_not_leak_future_data(ragged):
    model = make_random_model(HOURLY)
    origins = [hour(30), hour(180)]
    expected = [
        row
        for origin in origins
        for row in to_sorted_tuples(ragged.until(origin).forecast(model, [origin]))
    ]
    assert to_sorted_tuples(ragged.forecast(model, origins)) == expected
