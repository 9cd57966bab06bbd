"""Scratch tables must be retained while in use and deleted once they are no longer needed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from panelcast.session import run_concurrently
from panelcast.sources.filesystem import temporary_scope
from panelcast.sources.scratch import materialize, relay
from panelcast.sources.table import Table
from panelcast.streaming import feeds
from tests.compare import to_sorted_tuples


def get_scratch_dir(materialized_df):
    return Path(urlparse(materialized_df.inputFiles()[0]).path).parents[1]


def test_scope_deletes_only_tables_created_inside_it(spark):
    before_df = materialize(spark.range(1))
    with temporary_scope():
        outer_df = materialize(spark.range(2))
        with temporary_scope():
            (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert not get_scratch_dir(inner_df).exists() and outer_df.count() == 2
        second_outer_df = materialize(outer_df)
    after_df = materialize(before_df)
    assert [
        get_scratch_dir(df).exists()
        for df in (before_df, outer_df, second_outer_df, after_df)
    ] == [True, False, False, True]


def test_scope_deletes_tables_on_error(spark):
    with pytest.raises(RuntimeError, match="stopped"), temporary_scope():
        scratch_dir = get_scratch_dir(materialize(spark.range(1)))
        raise RuntimeError("stopped")
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_relay_retains_only_latest_table(spark):
    with relay() as checkpoint:
        first_df = checkpoint(spark.range(3))
        second_df = checkpoint(first_df.selectExpr("id + 1"))
        assert not get_scratch_dir(first_df).exists() and to_sorted_tuples(
            second_df
        ) == [(1,), (2,), (3,)]
    assert not get_scratch_dir(second_df).exists()


def test_stream_deletes_scratch_tables_after_each_micro_batch(spark, tmp_path):
    scratch_dirs, existing_dir_counts = [], []

    class LiveIds:
        table = Table(spark, str(tmp_path / "ids"), ["id"])

        def apply(self, batch_df):
            materialized_df = materialize(batch_df)
            scratch_dirs.append(get_scratch_dir(materialized_df))
            existing_dir_counts.append(sum(path.exists() for path in scratch_dirs))
            self.table.upsert(materialized_df)

    spark.range(3, numPartitions=3).write.parquet(str(tmp_path / "feed"))
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    assert to_sorted_tuples(feeds.process_available_data(stream_df, LiveIds())) == [
        (0,),
        (1,),
        (2,),
    ]
    assert existing_dir_counts == [1, 1, 1] and not any(
        path.exists() for path in scratch_dirs
    )
