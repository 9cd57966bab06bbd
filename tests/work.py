"""Collect Spark task input and shuffle metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class StageMetrics:
    """Metrics for completed tasks, grouped by stage."""

    def __init__(self):
        self.stages: dict[int, list[dict]] = defaultdict(list)

    def by_task(self, *path: str) -> list[list[int]]:
        def get_metric(metrics: dict) -> int:
            for key in path:
                metrics = metrics[key]
            return metrics

        return [list(map(get_metric, tasks)) for tasks in self.stages.values()]

    def total(self, *path: str) -> int:
        return sum(map(sum, self.by_task(*path)))

    @property
    def rows_read(self) -> int:
        return self.total("Input Metrics", "Records Read")

    @property
    def rows_shuffled(self) -> int:
        return self.total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def bytes_shuffled(self) -> int:
        return self.total("Shuffle Write Metrics", "Shuffle Bytes Written")


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect task metrics for Spark actions run in the block. The yielded object is only populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = StageMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().split("\n"):
            if line.startswith(
                '{"Event":"SparkListenerTaskEnd"'
            ) and "Task Metrics" in (event := json.loads(line)):
                metrics.stages[event["Stage ID"]].append(event["Task Metrics"])
