"""A Bloom filter applied during a scan, avoiding the shuffle that a semi join on many keys would require.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, 2007), so a membership test is one hash
and one lookup. The filter size is capped: beyond tens of millions of keys, the false positive rate increases.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from panelcast.functions.numbers import single_bit

MAX_WORDS = 1 << 22
MIN_WORDS = 1 << 10
BITS_PER_KEY = 5
# This bit density gives a false positive rate of about 1 in 10,000.
SET_BITS_PER_WORD = 5


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. ``words`` is a single-row DataFrame sent to tasks as a scalar subquery result."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter from ``keys_df``. Spark computes it at maximum size; it is then folded to fit the keys."""
        hashed_df = keys_df.select(xxhash64(*keys_df.columns).alias("hash"))
        by_word = hashed_df.groupBy(pmod("hash", lit(MAX_WORDS)))
        indices, masks = (
            col.to_numpy()
            for col in by_word.agg(bit_or(_mask(F.col("hash")))).toArrow().columns
        )
        target_size = max(
            int(np.bitwise_count(masks.view(np.uint64)).sum()) // SET_BITS_PER_WORD,
            MIN_WORDS,
        )
        words = np.zeros(min(1 << (target_size - 1).bit_length(), MAX_WORDS), np.int64)
        np.bitwise_or.at(words, indices % len(words), masks)
        table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
        return cls(keys_df.sparkSession.createDataFrame(table), len(words))

    def may_contain(self, *key: Column | str) -> Column:
        """Test membership, with rare false positives and no false negatives. Column types must match the keys'."""
        key_hash = xxhash64(*key)
        word = get(self.words.scalar(), pmod(key_hash, lit(self.size)).cast("int"))
        return bitwise_not(word).bitwiseAND(_mask(key_hash)) == 0


def _mask(key_hash: Column) -> Column:
    """Build a key's bitmask from the high bits of its hash. The low bits select the word."""
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), map(single_bit, positions))
