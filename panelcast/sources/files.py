"""Read and write folders of individually named files, one file per row, on the executors."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from panelcast.sources.filesystem import iter_empty_files, qualify_path
from panelcast.sources.scratch import materialize

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
MAX_STEM_LENGTH = 120


def with_file_name(files: DataFrame) -> DataFrame:
    """Add the base name of each ``path`` as ``file_name``."""
    return files.withColumn("file_name", substring_index("path", "/", -1))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty file in a folder, with its ``file_name`` and binary ``content``."""
    return with_file_name(spark.read.format("binaryFile").load(folder))


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte files in a folder, which Spark's file sources silently skip."""
    empty_files = {
        name: mtime
        for name, mtime in iter_empty_files(spark, folder)
        if not name.startswith((".", "_"))
    }
    columns = {
        "file_name": pa.array(list(empty_files), pa.string()),
        "modificationTime": pa.array(
            list(empty_files.values()), pa.timestamp("ms", "UTC")
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def build_numbered_file_name(number: Column, name: Column, suffix: Column) -> Column:
    """Build a unique, sanitized file name ``<number>__<stem><suffix>`` from a name in the input data."""
    stem = regexp_replace(
        regexp_replace(name, r"\.[^.]*\z", ""), r"[^A-Za-z0-9_-]", "_"
    )
    return concat(
        number.cast("string"), lit("__"), substring(stem, 1, MAX_STEM_LENGTH), suffix
    )


def parse_file_number(name: Column) -> Column:
    """Parse the numeric prefix of a name from ``build_numbered_file_name``; return null for other names."""
    return regexp_extract(name, r"\A(-?[0-9]+)__", 1).try_cast("bigint")


def get_num_decode_tasks(files: DataFrame) -> int:
    """Return the task count for decoding files, which costs far more than their size on disk suggests."""
    return max(
        files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files round-robin to spread large and small files across tasks."""
    return files.repartition(get_num_decode_tasks(files))


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to its unique ``file_name``; null content produces an empty file.

    Each file is staged in a sibling folder and moved into place when complete. Existing files with
    identical content are skipped, so task retries and job restarts leave no duplicate or partial
    files. Returns the other columns of ``files`` and a ``written`` flag that is false for skipped files.
    """
    target = qualify_path(files.sparkSession, folder)
    staging_suffix = f".drafts-{uuid.uuid4().hex}"
    schema = StructType(
        [*files.drop("content").schema, StructField("written", BooleanType())]
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(target)
        for batch in batches:
            written = [
                _write_file(
                    fs,
                    root,
                    root + staging_suffix,
                    name.as_py(),
                    content.as_py() or b"",
                )
                for name, content in zip(batch["file_name"], batch["content"])
            ]
            yield batch.drop_columns("content").append_column(
                "written", pa.array(written, pa.bool_())
            )

    fs, root = resolve_arrow_filesystem(target)
    fs.create_dir(root)
    fs.create_dir(root + staging_suffix)
    try:
        return materialize(
            files.withColumn("content", col("content").cast("binary")).mapInArrow(
                write_batches, schema
            )
        )
    finally:
        fs.delete_dir(root + staging_suffix)


def resolve_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
    )


def _write_file(
    fs: pyarrow.fs.FileSystem,
    folder: str,
    staging_folder: str,
    name: str,
    content: bytes,
) -> bool:
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"{name!r} is not a plain file name")
    path = f"{folder}/{name}"
    if fs.get_file_info(path).size == len(content):
        with fs.open_input_file(path) as existing:
            if existing.read() == content:
                return False
    staging_path = f"{staging_folder}/{uuid.uuid4().hex}"
    with fs.open_output_stream(staging_path) as stream:
        stream.write(content)
    fs.move(staging_path, path)
    return True
