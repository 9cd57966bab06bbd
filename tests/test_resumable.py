"""Resuming an interrupted fit must produce the same model as an uninterrupted fit."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from panelcast.feature_sets import MONTHLY
from panelcast.models.bins import FeatureBins
from panelcast.models.boosting import BoostingSettings, arranged, fit, to_ensemble
from panelcast.models.scoring import prediction
from panelcast.operators.panel import PANEL_KEY
from panelcast.plans.context import Inputs
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from tests.compare import to_sorted_tuples

SMALL_TREE_SETTINGS = BoostingSettings(rounds=7, leaves=7)


@pytest.fixture(scope="module")
def months(spark, medium_tables):
    return materialize(Inputs(spark, medium_tables).monthly.feature_table())


@pytest.fixture
def progress(spark, tmp_path):
    return Table(spark, str(tmp_path / "progress"))


@pytest.fixture
def fitted_rounds(monkeypatch):
    """Spy on `tree_estimator` and record the number of each boosting round that is fitted individually."""
    rounds = []
    original_estimator = BoostingSettings.tree_estimator

    def record_round(settings, gradient, round_no):
        rounds.append(round_no)
        return original_estimator(settings, gradient, round_no)

    monkeypatch.setattr(BoostingSettings, "tree_estimator", record_round)
    return rounds


def test_predictions_on_raw_features_match_mllib_on_binned_features(months):
    bins = FeatureBins.learn(months, months.count(), MONTHLY, 16)
    assert len(bins.cuts["lag_1m"]) == 15 and bins.cuts["year"] == [2022.5, 2023.5]
    lag_at_bin_edge = when(col("month") == 1, bins.cuts["lag_1m"][-1]).otherwise(
        col("lag_1m")
    )
    df = months.withColumn("lag_1m", lag_at_bin_edge)
    with arranged(bins.apply(df), df.count()) as vectors_df:
        mllib_model = (
            BoostingSettings(rounds=2).estimator(MONTHLY.target).fit(vectors_df)
        )
        expected = to_sorted_tuples(
            mllib_model.transform(vectors_df), *PANEL_KEY, "prediction"
        )
    actual = to_sorted_tuples(
        df.select(
            *PANEL_KEY, prediction(bins.restore(to_ensemble(mllib_model, MONTHLY)))
        )
    )
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-12
    )
