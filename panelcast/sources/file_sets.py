"""Publish a set of named files in one commit, so a directory never mixes versions from different runs.

Tasks write the files to a staging directory, which is deleted if any task fails. A small commit file then marks
the set as committed, and the staging directory replaces the published one. If a run is interrupted between these
steps, the next run completes the commit. Replaced sets are archived in ``<output_dir>.history``; only a run's
own staging directory is ever deleted here. Only one job at a time may publish to a directory.
"""

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from panelcast.sources import filesystem
from panelcast.sources.files import (
    list_empty_files,
    resolve_arrow_filesystem,
    read_files,
    write_files,
)


def publish_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Publish each row's ``content`` under its unique ``file_name``, and return the other columns.

    Other files in ``output_dir`` are copied into the new set. If the set is unchanged since the last commit,
    the directory stays in place and only missing or corrupted files are rewritten.
    """
    spark = files_df.sparkSession
    output_dir = output_dir.rstrip("/")
    history_dir = f"{output_dir}.history"
    staging_name = f"staged-{uuid.uuid4().hex}"
    staging_dir = f"{history_dir}/{staging_name}"
    last_commit = _complete_last_commit(spark, output_dir, history_dir)

    observation = Observation()
    digest = bit_xor(xxhash64("file_name", "content"))
    with ExitStack() as rollback:
        fs, staging_path = resolve_arrow_filesystem(
            filesystem.qualify_path(spark, staging_dir)
        )
        fs.create_dir(staging_path)
        rollback.callback(fs.delete_dir, staging_path)
        listing_df = write_files(
            files_df.observe(observation, digest.alias("digest")), staging_dir
        ).drop("written")
        commit = {
            "number": last_commit.get("number", 0) + 1,
            "staging": staging_name,
            **observation.get,
        }
        if last_commit and commit["digest"] == last_commit["digest"]:
            write_files(_read_file_contents(spark, staging_dir), output_dir)
            return listing_df
        if filesystem.exists(spark, output_dir):
            write_files(
                _read_file_contents(spark, output_dir).join(
                    listing_df, "file_name", "anti"
                ),
                staging_dir,
            )
        rollback.pop_all()
    filesystem.create_json(spark, f"{history_dir}/{commit['number']:010d}.json", commit)
    _complete_last_commit(spark, output_dir, history_dir)
    return listing_df


def _complete_last_commit(
    spark: SparkSession, output_dir: str, history_dir: str
) -> dict:
    """Move the last committed file set to ``output_dir`` if it is still staged, and return its commit metadata."""
    if (
        commit_path := filesystem.find_last_glob_match(spark, f"{history_dir}/*.json")
    ) is None:
        return {}
    commit = filesystem.read_json(spark, commit_path)
    if filesystem.exists(spark, staging_dir := f"{history_dir}/{commit['staging']}"):
        if filesystem.exists(spark, output_dir):
            filesystem.rename(
                spark,
                output_dir,
                f"{history_dir}/before-{commit['number']:010d}-{uuid.uuid4().hex[:8]}",
            )
        filesystem.rename(spark, staging_dir, output_dir)
    return commit


def _read_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    files_df = read_files(spark, source_dir).unionByName(
        list_empty_files(spark, source_dir), allowMissingColumns=True
    )
    return files_df.select("file_name", "content")
