from pyspark.sql.functions import broadcast, col

from panelcast.feature_sets import HOURLY
from panelcast.operators.panel import build_panel, get_latest_rows
from panelcast.sources.buckets import BucketSpec
from panelcast.streaming.readings import LiveNextHourForecast
from tests.builders import (
    PRICES_SCHEMA,
    make_meter_readings,
    create_df,
    hour,
    make_random_model,
)
from tests.compare import assert_same_rows
from tests.work import measured


def test_readings_outside_lookback_window_are_only_written_to_log(
    spark, tmp_path, no_broadcasts
):
    prices_df = broadcast(
        create_df(
            spark,
            PRICES_SCHEMA,
            [(hour(offset), offset % 30) for offset in range(2300, 2401)],
        )
    )
    dense_df = make_meter_readings(spark, range(10), range(2400))
    sparse_df = make_meter_readings(spark, range(10, 12), range(0, 2400, 11))
    second_meter_df = dense_df.where("group_id = 0").withColumn(
        "reading_id", -col("reading_id")
    )
    batch_df = dense_df.union(sparse_df).union(second_meter_df)
    live = LiveNextHourForecast(
        spark, str(tmp_path), prices_df, make_random_model(HOURLY), BucketSpec(count=3)
    )
    with measured(spark) as metrics:
        live.apply(batch_df)
    assert 0 < metrics.rows_shuffled < 1.25 * batch_df.count()
    assert_same_rows(
        live.recent.history(prices_df).rows,
        get_latest_rows(build_panel(batch_df), HOURLY.depth).drop("age"),
    )
