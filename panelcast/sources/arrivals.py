"""Track the files of a growing feed so that incremental runs read only the files they need."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from panelcast.functions.clock import time_literal
from panelcast.sources.schemas import read_input
from panelcast.sources.table import Table

# A rewritten file gets a new key. Filtering on this expression lets Spark prune files before opening them.
_FILE_KEY = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class ArrivalLedger:
    """Track the arrival time range of each input file under ``source_path`` in a table at ``path``.

    ``name`` identifies the input table, and ``arrival_expr`` is the SQL expression for a row's arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        path: str,
        name: str = "meter_readings",
        arrival_expr: str = "received_at",
    ):
        self.table = Table(spark, path)
        # List files before reading rows, so a file that arrives in between is not mistaken for an empty file.
        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(source_path)
        )
        self._files = listing_df.select(expr(_FILE_KEY).alias("file"))
        self._rows = read_input(spark, source_path, name)
        self._arrival = expr(arrival_expr)

    def unseen(self) -> DataFrame | None:
        """Return the rows from unrecorded files, or ``None`` if there are no new files."""
        if not self.table.exists():
            return self._rows
        file_keys = [file_key for (file_key,) in self._new_files().collect()]
        return self._in_files(file_keys) if file_keys else None

    def record(self, new_rows_df: DataFrame) -> None:
        """Record the source files of ``new_rows_df``, along with any new files that have no rows."""
        range_aggs = F.min(self._arrival).alias("first"), F.max(self._arrival).alias(
            "last"
        )
        ranges_df = new_rows_df.groupBy(expr(_FILE_KEY).alias("file")).agg(*range_aggs)
        self.table.append(ranges_df.join(self._new_files(), "file", "full"))

    def received_between(
        self, start_time: datetime | None, end_time: datetime
    ) -> DataFrame:
        """Return the rows that arrived in ``(start_time, end_time]``. A ``None`` start means no lower bound."""
        if (new_rows_df := self.unseen()) is not None:
            self.record(new_rows_df)
        arrival = self._arrival
        start = time_literal(start_time)
        end = time_literal(end_time)
        if start_time is None:
            return self._rows.where(arrival <= end)
        overlapping_df = self.table.read().where(
            (col("last") > start) & (col("first") <= end)
        )
        return self._in_files([row.file for row in overlapping_df.collect()]).where(
            (arrival > start) & (arrival <= end)
        )

    def _new_files(self) -> DataFrame:
        return (
            self._files.join(self.table.read(), "file", "anti")
            if self.table.exists()
            else self._files
        )

    def _in_files(self, file_keys: list[int]) -> DataFrame:
        return self._rows.where(
            f"{_FILE_KEY} IN ({', '.join(map(str, file_keys)) or 'NULL'})"
        )
