"""Test that read and shuffle volume for forecasts, merges and streams scales with new data, not stored history."""

import pytest
from pyspark.sql.functions import broadcast, col, lit

from panelcast.feature_sets import HOURLY
from panelcast.operators import bloom
from panelcast.operators.bloom import BloomFilter
from panelcast.operators.history import HourlyHistory
from panelcast.operators.panel import PANEL_KEY, collect_days
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.scratch import materialize
from panelcast.sources.table import Table
from panelcast.streaming import readings
from panelcast.streaming.log import ReadingLog
from tests.builders import (
    PRICES_SCHEMA,
    make_meter_readings,
    create_df,
    hour,
    make_random_model,
)
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.work import measured

pytestmark = pytest.mark.usefixtures("no_broadcasts")

GROUPS = range(100)
PAST = range(-2400, 0)
TODAY = range(24)
STORED_ROWS = len(GROUPS) * len(PAST)
NEW_ROWS = len(GROUPS) * len(TODAY)
# Use a bucket count that differs from the session's shuffle partition count, so no join avoids a shuffle by chance.
BUCKETS = BucketSpec(count=3)


@pytest.fixture(scope="module")
def prices(spark):
    return create_df(
        spark,
        PRICES_SCHEMA,
        [(hour(offset), offset % 30) for offset in range(-300, 40)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(0, 400_000, 4))
    match_counts_df = (
        spark.range(400_000)
        .where(bloom_filter.may_contain("id"))
        .groupBy(col("id") % 4 == 0)
        .count()
    )
    assert (
        dict(match_counts_df.collect())[True] == 100_000
        and dict(match_counts_df.collect()).get(False, 0) < 150
    )
    assert (
        spark.range(1000)
        .where(BloomFilter.of(spark.range(0)).may_contain("id"))
        .isEmpty()
    )


def test_shuffle_volume_does_not_grow_with_dense_group_history(
    spark, prices, monkeypatch
):
    sparse_df = make_meter_readings(spark, range(100, 105), range(-7000, 0, 100))
    inactive_df = make_meter_readings(spark, range(105, 110), range(-4000, -900))
    model = make_random_model(HOURLY)
    rows_shuffled = []
    forecasts = []
    for history_hours in (2400, 7200):
        readings_df = materialize(
            make_meter_readings(spark, GROUPS, range(-history_hours, 0))
            .union(sparse_df)
            .union(inactive_df)
        )
        history = HourlyHistory.from_readings(readings_df, prices=prices)
        with measured(spark) as metrics:
            forecasts.append(
                (
                    history.forecast(model).toArrow(),
                    history.next_hour_features(hour(-1)).toArrow(),
                )
            )
        rows_shuffled.append(metrics.rows_shuffled)
    assert 0 < rows_shuffled[0] <= rows_shuffled[1] < 1.02 * rows_shuffled[0]

    # An undersized Bloom filter matches every key, which disables history pruning.
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    monkeypatch.setattr(bloom, "_mask", lambda _: lit(1).cast("bigint"))
    assert history.since(hour(-1)).rows.count() == readings_df.count()
    unpruned = (
        history.forecast(model).toArrow(),
        history.next_hour_features(hour(-1)).toArrow(),
    )
    for pruned in forecasts:
        for actual, expected in zip(pruned, unpruned):
            assert_same_rows(actual, expected)


@pytest.mark.parametrize("kind", ["panel", "totals", "features", "next hour", "errors"])
def test_daily_batch_with_late_readings_does_not_shuffle_stored_tables(
    spark, tmp_path, prices, kind
):
    forecasts_df = make_meter_readings(spark, GROUPS, range(-2400, 24)).selectExpr(
        "to_timestamp_ntz(date(measured_at)) AS origin_at",
        *PANEL_KEY,
        "consumption AS prediction",
    )
    table_cls, *static_inputs = {
        "panel": (readings.LivePanel, prices),
        "totals": (readings.LiveMonthlyTotals,),
        "features": (readings.LiveHourlyFeatures, prices),
        "next hour": (
            readings.LiveNextHourForecast,
            broadcast(prices),
            make_random_model(HOURLY),
        ),
        "errors": (readings.LiveForecastError, forecasts_df),
    }[kind]
    live_table = table_cls(spark, str(tmp_path), *static_inputs, BUCKETS)
    live_table.apply(make_meter_readings(spark, GROUPS, PAST))
    late_df = make_meter_readings(spark, GROUPS, range(-1200, -1199)).withColumn(
        "reading_id", -col("reading_id")
    )
    with measured(spark) as metrics:
        live_table.apply(make_meter_readings(spark, GROUPS, TODAY).union(late_df))
    assert (
        0
        < max(
            map(
                sum, metrics.by_task("Shuffle Write Metrics", "Shuffle Records Written")
            )
        )
        <= NEW_ROWS + 100
    )


def test_log_append_scans_few_rows_outside_batch_days(spark, tmp_path):
    log = ReadingLog(spark, str(tmp_path), BucketSpec(count=1))
    log.append(make_meter_readings(spark, range(400), PAST))
    batch_df = make_meter_readings(spark, range(500), range(-1200, -1176))
    with measured(spark) as metrics:
        log.append(batch_df)
    assert 0 < metrics.rows_read < 400 * len(PAST) / 12
    assert to_sorted_tuples(
        log.table.read(days=collect_days(batch_df)).groupBy("entry").count()
    ) == [(1, 400 * 24), (2, 100 * 24)]
