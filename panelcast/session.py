"""Create a Spark session and run independent actions on it concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression takes a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and multi-stage jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few dozen monthly partition directories is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_previous_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Settings not specified here come from ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("panelcast").config(
        map=_DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting and restore it when the last context using it exits, across all threads."""
    with _settings_lock:
        _previous_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _previous_settings[spark, name].pop())
            if not _previous_settings[spark, name]:
                del _previous_settings[spark, name]


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], T],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order.

    This keeps the cluster utilized during an action's short or low-parallelism stages.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
