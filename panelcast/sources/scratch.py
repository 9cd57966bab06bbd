"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.filesystem import make_temporary_folder, temporary_scope


def get_scratch_root(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder that is deleted when its ``temporary_scope`` or the application exits."""
    return make_temporary_folder(spark, get_scratch_root(spark), "panelcast")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so multiple actions can reuse it without recomputation.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def relay() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for iterative jobs that deletes each scratch table once the next is written."""
    with ExitStack() as previous_cleanup_stack:

        def materialize_iteration(df: DataFrame) -> DataFrame:
            with temporary_scope() as cleanup_stack:
                materialized = materialize(df)
                previous_cleanup_stack.close()
                previous_cleanup_stack.enter_context(cleanup_stack.pop_all())
            return materialized

        yield materialize_iteration
