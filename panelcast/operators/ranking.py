"""Compute exact ranks and medians without moving a whole column to a single partition.

Spark's ``median`` and an unpartitioned ``row_number`` both have that bottleneck. Here a quantile
sketch only chooses the range boundaries; the results come from exact counts.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

MAX_RANGES = 2048
MAX_SORTED_VALUES = 100_000
SKETCH_ERROR = 0.001


def with_range_index(
    df: DataFrame, column: str, boundaries: Sequence[float], output_col: str
) -> DataFrame:
    """Bucketize ``column`` by the ascending ``boundaries``, adding the 0-based range index as ``output_col``."""
    if not boundaries:
        return df.withColumn(output_col, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def compute_quantile_boundaries(
    df: DataFrame, column: str, num_ranges: int
) -> list[float]:
    """Return distinct boundaries that split a numeric column into up to ``num_ranges`` ranges of similar size."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        set(
            df.approxQuantile(
                column, probabilities, min(SKETCH_ERROR, 0.25 / num_ranges)
            )
        )
    )


def with_row_numbers(
    df: DataFrame, order_col: str, output_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers ordered by a numeric column and partitioned by ``partition_cols``.

    Each range of values is numbered independently, then offset by the row counts of the preceding ranges.
    ``df`` is read three times, so it should be materialized.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = compute_quantile_boundaries(
        df, order_col, min(max(num_partitions, 2), MAX_RANGES)
    )
    bucketed_df = with_range_index(df, order_col, boundaries, "_range")
    range_key = [*partition_cols, "_range"]
    counts_df = bucketed_df.groupBy(range_key).count()
    sizes_df = counts_df.groupBy(*partition_cols).agg(
        sort_array(collect_list(struct("_range", "count"))).alias("sizes")
    )
    preceding_counts = F.slice("sizes.count", 1, col("place"))
    offsets_df = sizes_df.select(
        "*", posexplode("sizes._range").alias("place", "_range")
    ).select(
        *range_key,
        aggregate(
            preceding_counts, lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("_offset"),
    )
    row_number = col("_offset") + F.row_number().over(
        Window.partitionBy(range_key).orderBy(order_col)
    )
    return bucketed_df.join(offsets_df, range_key).select(
        *df.columns, row_number.alias(output_col)
    )


def exact_median(
    df: DataFrame, column: str, max_sorted: int = MAX_SORTED_VALUES
) -> float | None:
    """Return the exact median of the non-null values, averaging two middle values. ``df`` should be materialized."""
    value = col("value")
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    count = values_df.count()
    if count == 0:
        return None
    lower = _value_at_rank(values_df, count, (count - 1) // 2, max_sorted)
    if count % 2:
        return lower
    count_le_lower, next_value = values_df.agg(
        count_if(value <= lower), F.min(when(value > lower, value))
    ).first()
    return lower if count_le_lower > count // 2 else lower / 2 + next_value / 2


def _value_at_rank(
    values_df: DataFrame, count: int, rank: int, max_sorted: int
) -> float:
    """Find the value at a 0-based rank iteratively; each pass keeps well under one percent of the candidates."""
    value = col("value")
    while count > max_sorted:
        margin = 2 * SKETCH_ERROR + 1 / count
        probabilities = [
            max(rank / count - margin, 0.0),
            min((rank + 1) / count + margin, 1.0),
        ]
        low, high = values_df.approxQuantile("value", probabilities, SKETCH_ERROR)
        count_le_low, count_lt_high = values_df.agg(
            count_if(value <= low), count_if(value < high)
        ).first()
        if rank < count_le_low:
            return low
        if rank >= count_lt_high:
            return high
        values_df = values_df.where((value > low) & (value < high))
        count = count_lt_high - count_le_low
        rank = rank - count_le_low
    return values_df.orderBy(value).offset(rank).first()[0]
