"""Spark bucketing for plain directories, so joins, aggregations and windows reuse the stored partitioning.

Spark only reads and writes buckets through its catalog. Each directory is therefore registered as an external
table only while it is being written or opened, which leaves no catalog entries and requires no metastore.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.session import session_setting
from panelcast.sources.filesystem import get_folder_size, qualify_path

MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
# Size in Parquet, about 1-2 million panel rows: small enough for a task to sort in memory with their features.
BYTES_PER_BUCKET = 8 << 20


def compute_num_buckets(size: int) -> int:
    """Return a power-of-two bucket count for a table of about ``size`` bytes."""
    return min(
        2 ** math.ceil(math.log2(max(size / BYTES_PER_BUCKET, MIN_BUCKETS))),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hash-partitions rows by ``columns`` into ``count`` bucket files."""

    columns: Sequence[str] = ("group_id",)
    count: int = MIN_BUCKETS

    @classmethod
    def for_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a spec that buckets by group, estimating the table size from the source files in ``folder``."""
        return cls(count=compute_num_buckets(get_folder_size(spark, folder)))

    def align(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return rows.repartition(self.count, *self.columns)

    def write(
        self,
        aligned_df: DataFrame,
        folder: str,
        sort_by: Sequence[str],
        compression: str | None = None,
    ) -> None:
        """Write rows already partitioned by bucket to a new directory, as one sorted file per bucket."""
        spark = aligned_df.sparkSession
        writer = aligned_df.write.bucketBy(self.count, *self.columns).sortBy(
            *(sort_by or self.columns)
        )
        if compression:
            writer = writer.option("compression", compression)
        with _external_table(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, folder))

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        parent: str,
        folders: Sequence[str],
    ) -> DataFrame:
        """Read ``folders`` under ``parent`` in a single scan, with each task reading its bucket from all of them."""
        base_path = qualify_path(spark, parent)
        pattern = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_path)
            + "/{"
            + ",".join(folders)
            + "}"
        )
        with _external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (basePath {_quote_sql_string(base_path)}) "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(pattern)}"
            )
            return spark.table(table_name)


def allow_subset_bucket_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow shuffle-free joins in this context when both sides are co-bucketed on a subset of the join keys.

    By default Spark shuffles both sides of a join on group and time, even if both are bucketed by group.
    The setting is restored when the last open context exits, because it would defeat salting in other joins.
    """
    return session_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"panelcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
