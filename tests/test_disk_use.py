"""Tests for the intermediate disk usage of full-history jobs."""

import pyarrow.parquet as pq

from panelcast.plans import features, streams
from tests.work import measured


def codecs(folder):
    footers = (pq.read_metadata(path) for path in folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_training_sets_are_written_with_zstd_without_sorting_vectors(
    spark, small_tables, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    peak_memory = []
    for job in (features.hourly_features, features.hourly_training_sets):
        with measured(spark) as metrics:
            job(spark, small_tables, str(tmp_path))
        write_tasks = (
            task
            for tasks in metrics.stages.values()
            for task in tasks
            if task["Output Metrics"]["Bytes Written"]
        )
        peak_memory.append(max(task["Peak Execution Memory"] for task in write_tasks))
    assert 0 < peak_memory[1] < 1.2 * peak_memory[0]
    assert codecs(tmp_path / "hourly_training_sets") == {"ZSTD"}


def test_stream_panel_writes_all_copies_of_readings_with_zstd(
    spark, odd_tables, tmp_path
):
    streams.stream_panel(spark, odd_tables, str(tmp_path))
    panel_dir = tmp_path / "live_panel"
    assert set().union(
        *map(
            codecs,
            [panel_dir / "inbox", panel_dir / "readings", *panel_dir.glob("version=*")],
        )
    ) == {"ZSTD"}
