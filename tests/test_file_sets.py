"""Test that a forecast folder never mixes file versions from different runs, wherever a later run fails."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from panelcast.sources import filesystem
from panelcast.sources.file_sets import publish_files


def make_file_set(spark, text, failing=False):
    """Build a DataFrame of eight files, one per partition. The last partition raises if `failing` is set."""
    content = when((col("id") == 7) & lit(failing), raise_error("stopped")).otherwise(
        text
    )
    file_ids = spark.range(8, numPartitions=8)
    return file_ids.select(
        col("id").cast("string").alias("file_name"), content.alias("content")
    )


def read_files(folder):
    return [path.read_text() for path in sorted(folder.iterdir())]


@pytest.fixture
def folder(spark, tmp_path):
    publish_files(make_file_set(spark, "old"), str(tmp_path / "out box"))
    return tmp_path / "out box"


def test_failed_task_preserves_old_files_and_leaves_no_staging_files(
    spark, folder, tmp_path
):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        publish_files(
            make_file_set(spark, "new", failing=True).coalesce(1), str(folder)
        )
    assert (
        read_files(folder) == ["old"] * 8
        and sorted(tmp_path.rglob("*")) == paths_before
    )


def test_publish_preserves_unrelated_files_and_archives_previous_set(
    spark, folder, tmp_path
):
    for name, text in {"empty": "", "notes.txt": "mine"}.items():
        (folder / name).write_text(text)
    assert publish_files(make_file_set(spark, "new"), str(folder)).count() == 8
    (archive_dir,) = tmp_path.glob("out box.history/before-*")
    assert read_files(folder) == [*["new"] * 8, "", "mine"] and read_files(
        archive_dir
    ) == [*["old"] * 8, "", "mine"]


@pytest.mark.parametrize("renames_done", [0, 1])
def test_crash_after_commit_never_mixes_sets_and_recovers_on_next_publish(
    spark, folder, monkeypatch, renames_done
):
    side_effects = iter([*[filesystem.rename] * renames_done, lambda *_: 1 / 0])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(filesystem, "rename", lambda *args: next(side_effects)(*args))
        publish_files(make_file_set(spark, "new"), str(folder))
    assert not folder.exists() if renames_done else read_files(folder) == ["old"] * 8
    with pytest.raises(Exception, match="stopped"):
        publish_files(make_file_set(spark, "newer", failing=True), str(folder))
    assert read_files(folder) == ["new"] * 8
