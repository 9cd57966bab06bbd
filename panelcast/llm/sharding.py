"""Assign records to equal-sized shards by range partitioning a hashed key on sampled boundaries.

The key space is split into many more ranges than there are shards. Sampling only proposes boundaries:
each range is then measured exactly, oversized ranges are resampled and split, and consecutive ranges
are grouped into shards by their actual sizes. All per-record logic uses native Spark expressions.
"""

import math
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from panelcast.llm.frames import constant_array, range_partition_id, row_struct
from panelcast.llm.words import text_or_empty
from panelcast.sources.scratch import materialize

RANGES_PER_SHARD = 64
# Each range is sorted by a single task, so very large shards are split into more ranges.
MAX_RANGE_SIZE = 1 << 30
SAMPLES_PER_RANGE = 16
MAX_SAMPLE = 1_000_000
# A key's high bits come from the text hash, and its low bits distinguish duplicates of that text.
_COPY_BITS = 24


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    lowest: int
    highest: int


def text_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its separator, or 1 for a null text."""
    return octet_length(text_or_empty(text)).cast("bigint") + 1


def shard_key(
    text: Column | str = "text", id_col: Column | str = "doc_id", seed: int = 0
) -> Column:
    """Build a seeded, pseudorandom sort key that keeps duplicate texts adjacent."""
    text_bits = shiftleft(
        shiftright(xxhash64(lit(seed), text_or_empty(text)), _COPY_BITS), _COPY_BITS
    )
    return text_bits + pmod(xxhash64(lit(seed), id_col), lit(1 << _COPY_BITS))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tie_break: str = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless 0-based index in the shard by ``key``, then ``tie_break``.

    ``key`` and ``size`` are long columns, such as ``shard_key`` and ``text_size``. Null keys are treated
    as 0 and sizes are clamped to at least 1. A shard's size deviates from the mean by at most
    ``2 / ranges_per_shard`` of the mean, or by the size of one key's rows if that is larger. Duplicate
    texts share a shard unless a boundary falls among them, which avoids skew when one text dominates
    the corpus.

    Rows with the same key, such as duplicate rows, get consecutive slots in one shard. Shards can be
    empty when rows are few or very large, and empty input returns an empty result. All columns are
    preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard and one range per shard.")
    keyed = df.select(
        row_struct(),
        coalesce(key, lit(0)).cast("bigint").alias("key"),
        greatest(size, lit(1)).cast("bigint").alias("size"),
    )
    key_stats = materialize(
        keyed.groupBy("key").agg(count("*").alias("rows"), F.sum("size").alias("size"))
    )
    ranges = _split_key_ranges(key_stats, num_shards * ranges_per_shard)

    total_size = sum(part.size for part in ranges)
    end_offsets = accumulate(part.size for part in ranges)
    shard_by_range = [
        (2 * end - part.size) * num_shards // (2 * total_size)
        for part, end in zip(ranges, end_offsets)
    ]
    slot_offsets = []
    shard_row_counts = [0] * num_shards
    for part, shard in zip(ranges, shard_by_range):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += part.rows

    with_range = keyed.withColumn(
        "range", range_partition_id(col("key"), [part.lowest for part in ranges[1:]])
    )
    range_window = Window.partitionBy("range").orderBy("key", col("row")[tie_break])
    ranked = with_range.withColumn("place", row_number().over(range_window) - 1)
    output_row = col("row").withField(
        "shard", constant_array(shard_by_range)[col("range")].cast("int")
    )
    output_row = output_row.withField(
        "slot", constant_array(slot_offsets)[col("range")] + col("place")
    )
    return ranked.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write documents as Parquet to the new directory ``path``, with one ``shard=<n>`` partition per shard.

    Each task writes the ranges it has just ranked, so texts are shuffled only once and no shard
    has to pass through a single task.
    """
    sharded = assign_shards(docs, num_shards, shard_key(seed=seed), text_size())
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_key_ranges(key_stats: DataFrame, num_ranges: int) -> list[_Range]:
    """Return sorted, non-empty key ranges, each a single key or at most ``2 / num_ranges`` of the total size."""
    boundaries: list[int] = []
    while True:
        with_range = key_stats.withColumn(
            "range", range_partition_id(col("key"), boundaries)
        )
        range_stats = with_range.groupBy("range").agg(
            F.sum("rows"), F.sum("size"), F.min("key"), F.max("key")
        )
        ranges = sorted(_Range(*row) for row in range_stats.collect())
        target_size = min(
            sum(part.size for part in ranges) / num_ranges, MAX_RANGE_SIZE
        )
        oversized = {
            part.number: part
            for part in ranges
            if part.size > 2 * target_size and part.lowest < part.highest
        }
        if not oversized:
            return ranges
        boundaries = sorted(
            {*boundaries, *_sample_range_boundaries(with_range, oversized, target_size)}
        )


def _sample_range_boundaries(
    key_stats: DataFrame, oversized: dict[int, _Range], target_size: float
) -> list[int]:
    """Choose boundaries for oversized ranges from the quantiles of a size-weighted sample.

    Uses threshold sampling (Duffield, Lund and Thorup, 2005). The threshold is derived from the known
    range sizes, so only the sample is sent to the driver, regardless of the number of tasks.
    """
    num_subranges = sum(
        math.ceil(part.size / target_size) for part in oversized.values()
    )
    sample_size = min(num_subranges * SAMPLES_PER_RANGE, MAX_SAMPLE)
    is_oversized = (
        get(
            constant_array([int(n in oversized) for n in range(max(oversized) + 1)]),
            col("range"),
        )
        == 1
    )
    uniform = (shiftrightunsigned(xxhash64("key", "range"), 11) + 1) / float(1 << 53)
    min_weight = sum(part.size for part in oversized.values()) / sample_size
    sampled_keys = key_stats.where(is_oversized & (col("size") >= uniform * min_weight))
    sample = sampled_keys.select("range", "key", "size").collect()

    # Fall back to splitting off a range's highest key if the sample yields no boundary, to guarantee termination.
    boundaries = {range_id: [part.highest] for range_id, part in oversized.items()}
    for range_id, group in groupby(sorted(sample), lambda row: row.range):
        keys, weights = zip(*[(row.key, max(row.size, min_weight)) for row in group])
        step = sum(weights) / math.ceil(oversized[range_id].size / target_size)
        quantiles = [
            cumulative_weight // step
            for cumulative_weight in accumulate(weights, initial=0)
        ]
        splits = [
            key
            for key, previous, current in zip(keys[1:], quantiles, quantiles[1:])
            if current > previous
        ]
        # Isolate any hot key that fills a whole range by splitting on both sides of it.
        splits += [
            key + offset
            for key, weight in zip(keys, weights)
            if weight >= step
            for offset in (0, 1)
        ]
        part = oversized[range_id]
        boundaries[range_id] = [
            key for key in splits if part.lowest < key <= part.highest
        ] or boundaries[range_id]
    return [key for splits in boundaries.values() for key in splits]
