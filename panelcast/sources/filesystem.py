"""Lightweight metadata operations on the Hadoop file system that Spark resolves for a path."""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

_scope: ContextVar[ExitStack | None] = ContextVar("temporary_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def iter_empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and modification time, in milliseconds, of each zero-byte file. The listing is streamed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    listing = fs.listStatusIterator(hadoop_path)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() == 0 and status.isFile():
            yield status.getPath().getName(), status.getModificationTime()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when its ``temporary_scope`` or the application exits."""
    path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(
            lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path)
        )
    return path


@contextmanager
def temporary_scope() -> Iterator[ExitStack]:
    """Delete temporary folders created inside the block on exit, even if it raises.

    DataFrames backed by those folders become unreadable, so write any results that must persist elsewhere.
    Yields the stack of cleanup callbacks so the caller can defer them with ``pop_all``.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield cleanup_stack
        finally:
            _scope.reset(token)


def create_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Create a JSON file atomically; raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(document, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by ``create_json``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a short hash of the path, size and modification time of the files under ``paths``."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
