"""Long-format readings updated incrementally from a watched folder of workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.operators.corrections import merge_deliveries
from panelcast.operators.panel import PANEL_KEY
from panelcast.session import run_concurrently
from panelcast.sources import workbooks
from panelcast.sources.buckets import BucketSpec
from panelcast.sources.files import list_empty_files
from panelcast.sources.table import Table

_SHEETS = [workbooks.CONSUMPTION]


class LiveWorkbookPanel:
    """One reading per group and timestamp. A late-arriving workbook never overwrites a newer one."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: BucketSpec = BucketSpec()
    ):
        self.spark = spark
        self.table = Table(
            spark, path, PANEL_KEY, buckets=buckets, day_of="measured_at"
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", ["workbook_id", "sheet", "row_no"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        blocks_df = workbooks.decode_workbooks(batch_df, _SHEETS).persist()
        try:
            blocks_df.count()  # Materialize the cache to decode once and give the join planner accurate sizes.
            run_concurrently(
                self.spark,
                lambda: merge_deliveries(
                    self.table, workbooks.extract_consumption_rows(blocks_df)
                ),
                lambda: self.quarantine.upsert(
                    workbooks.quarantine(blocks_df, _SHEETS)
                ),
            )
        finally:
            blocks_df.unpersist()

    def set_aside_empty_files(self, folder: str) -> None:
        """Quarantine the folder's zero-byte files, which the file stream source skips."""
        empty_files_df = list_empty_files(self.spark, folder).withColumn(
            "content", lit(b"")
        )
        if not empty_files_df.isEmpty():
            blocks_df = workbooks.decode_workbooks(
                workbooks.assign_workbook_ids(empty_files_df), []
            )
            self.quarantine.upsert(workbooks.quarantine(blocks_df, []))
