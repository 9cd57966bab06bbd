"""Tests for fitting from packed rows. This path is meant for large training sets and is forced on here."""

from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from panelcast.feature_sets import MONTHLY
from panelcast.models import boosting
from panelcast.models.boosting import BoostingSettings, fit
from panelcast.models.scoring import prediction
from panelcast.plans import submissions
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from tests.builders import make_meter_readings

FAST_BOOSTING_SETTINGS = BoostingSettings(rounds=2, leaves=7)
FEATURES = replace(MONTHLY, target="consumption", names=("group_id", "x", "y"))


@pytest.fixture
def packed(monkeypatch):
    """Force packed fitting for every training set, and fail the test if MLlib is used instead."""
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(
        BoostingSettings,
        "_tree_options",
        lambda _: pytest.fail("MLlib was given a large set"),
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)


@pytest.fixture(scope="module")
def rows(spark):
    feature_columns = {
        name: pmod(xxhash64("reading_id", lit(name)), lit(40)) for name in ("x", "y")
    }
    target = col("x") * col("y") / 7 + 11 * col("group_id") - col("consumption") - 90
    return materialize(
        make_meter_readings(spark, range(10), range(500))
        .withColumns(feature_columns)
        .withColumn("consumption", target)
    )


def test_packed_fit_matches_mllib_without_sampling(rows, request):
    settings = BoostingSettings(
        rounds=3, leaves=15, feature_fraction=1.0, row_fraction=1.0, min_leaf_rows=200
    )
    expected = fit(rows, FEATURES, settings)
    request.getfixturevalue("packed")
    actual = fit(rows, FEATURES, settings)
    diff_df = rows.select(
        (prediction(actual.ensemble) - prediction(expected.ensemble)).alias(
            "difference"
        )
    )
    assert diff_df.agg(F.max(F.abs("difference"))).first()[0] < 1e-9
    assert actual.importances == pytest.approx(expected.importances)


def test_packed_sampling_depends_only_on_seed_and_leaves_no_cached_rdds(
    spark, rows, packed, monkeypatch
):
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    model = fit(rows, FEATURES, FAST_BOOSTING_SETTINGS).ensemble
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    assert fit(rows.repartition(5), FEATURES, FAST_BOOSTING_SETTINGS).ensemble == model
    assert (
        fit(rows, FEATURES, replace(FAST_BOOSTING_SETTINGS, seed=2)).ensemble != model
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_packed_model_produces_valid_hourly_submission(spark, small_tables, packed):
    cells_pdf = submissions.hourly_submission(
        spark, small_tables, settings=FAST_BOOSTING_SETTINGS
    ).toPandas()
    assert (
        set(cells_pdf.step) == set(range(1, 49))
        and cells_pdf.cell.str.fullmatch(r"-?\d+,\d{9}").all()
    )
    assert cells_pdf.cell.nunique() > 2


def test_feature_bundling_does_not_change_trees(rows, packed, monkeypatch):
    models = []
    for cells_per_bundle in (1, 500, 60_000):
        monkeypatch.setattr(
            "panelcast.models.packed._CELLS_PER_BUNDLE", cells_per_bundle
        )
        models.append(fit(rows, FEATURES, FAST_BOOSTING_SETTINGS).ensemble)
    assert models[0] == models[1] == models[2] and len(models[0].trees[0]) == 15


def test_batched_block_aggregation_does_not_change_trees(rows, packed, monkeypatch):
    expected = fit(rows, FEATURES, FAST_BOOSTING_SETTINGS).ensemble
    monkeypatch.setattr("panelcast.models.packed._ROWS_PER_BLOCK", 300)
    monkeypatch.setattr("panelcast.models.packed._BLOCKS_PER_SUM", 3)
    assert fit(rows, FEATURES, FAST_BOOSTING_SETTINGS).ensemble == expected


def test_fit_restores_arrow_max_bytes_per_batch(spark, rows, packed):
    fit(rows, FEATURES, replace(FAST_BOOSTING_SETTINGS, rounds=1))
    assert (
        spark.sparkContext.getLocalProperty(
            "spark.sql.execution.arrow.maxBytesPerBatch"
        )
        is None
    )
