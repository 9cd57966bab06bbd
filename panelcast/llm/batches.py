"""Run vectorized functions over a text column inside Spark tasks, in size-limited batches."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from panelcast.llm.words import text_or_empty

SLICE_SIZE = 1 << 19

Kernel = Callable[[pa.Array], pa.Array]

_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * SLICE_SIZE,
}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the size of Arrow batches sent to Python workers for actions run inside this context.

    At Spark's default size, a text batch takes tens of megabytes, with several copies in the JVM and in every worker.
    """
    with ExitStack() as stack:
        for conf_key, limit in _BATCH_LIMITS.items():
            stack.callback(spark.conf.set, conf_key, spark.conf.get(conf_key))
            spark.conf.set(conf_key, limit)
        yield


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split texts or lists into row slices. Only a slice's last row can push it over ``max_size`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def map_values(
    column: Column | str, kernel: Kernel, result_type: str, max_size: int = SLICE_SIZE
) -> Column:
    """Apply ``kernel`` to a text or list column as an Arrow UDF, producing one value per row."""

    @arrow_udf(result_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, max_size):
                yield kernel(values[row_slice])

    return apply_kernel(column)


def map_texts(
    text: Column | str, kernel: Kernel, result_type: str, max_size: int = SLICE_SIZE
) -> Column:
    """Apply ``map_values`` to a text column, replacing nulls with empty strings first."""
    return map_values(text_or_empty(text), kernel, result_type, max_size)


def count_buckets_by_group(
    docs: DataFrame,
    group: Column,
    shape: tuple[int, int],
    bucket_fn: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Count, per group, the occurrences of each bucket index that ``bucket_fn`` returns for the texts in ``docs``.

    ``group`` is each row's zero-based group index, and ``shape`` is ``(num_groups, num_buckets)``.
    Counts are pre-aggregated per partition, so nothing larger than ``shape`` is shuffled or collected.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for group_index in batch["group"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["group"], group_index))
                for row_slice in iter_slices(texts):
                    np.add.at(counts[group_index], bucket_fn(texts[row_slice]), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": counts.ravel()[nonzero_cells]}
        )

    keyed_texts = docs.select(group.alias("group"), text_or_empty().alias("text"))
    partial_counts = keyed_texts.mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
