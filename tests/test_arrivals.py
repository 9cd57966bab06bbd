"""Test that the arrival ledger treats each feed file as new only once."""

from panelcast.sources.arrivals import ArrivalLedger
from tests.builders import make_meter_readings, hour


def test_ledger_records_empty_files(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    ledger_dir = str(tmp_path / "ledger")
    readings = make_meter_readings(spark, range(2), range(24))
    for batch, expected in (
        (readings.limit(0), 0),
        (readings, 48),
        (readings.limit(0), 48),
    ):
        batch.write.parquet(feed_dir, mode="append")
        assert (
            ArrivalLedger(spark, feed_dir, ledger_dir)
            .received_between(hour(0), hour(24))
            .count()
            == expected
        )
        assert ArrivalLedger(spark, feed_dir, ledger_dir).unseen() is None
