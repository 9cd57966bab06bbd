"""Count frequent phrases exactly with the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase with ``min_count`` occurrences reaches a proportional local support threshold in at least one
shard of the corpus. The first pass mines each shard at that lower threshold to generate candidates, and
the second pass counts only those candidates across all texts.

The local support must exceed 1 to prune anything, so there are few shards, each far too large for one task.
Each shard is therefore read in *blocks* of texts and aggregated in *buckets* of phrases. Until the second
pass, a phrase is a 32-bit hash code within its bucket; collisions can only add false positive candidates.
Each block receives only the candidates that occur in it, so they are never broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from panelcast.llm.arrays import splitmix64_finalize, concat_ranges, utf8_bytes
from panelcast.llm.frames import row_key
from panelcast.llm.word_ids import Words, to_utf8_list
from panelcast.llm.words import text_or_empty

UNKNOWN_LANGUAGE = "und"
# Phrases never span punctuation or line breaks.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

_MARKS_PER_CANDIDATE = 32
_IS_BREAK = bytes(value in BREAKS for value in range(256))
_IN_WORD = bytes(value not in BREAKS + SPACES for value in range(256))


@dataclass(frozen=True)
class MiningSettings:
    """Settings for mining phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``shards`` and ``block_bytes`` (the amount of text a task holds at once) do not affect the result.
    """

    min_count: int = 10
    max_words: int = 3
    shards: int = 3
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if min(self.min_count, self.max_words, self.shards, self.block_bytes) < 1:
            raise ValueError("All mining settings must be at least 1.")


def frequent_phrases(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for every frequent phrase, including single words.

    ASCII letters are lowercased and words are joined by a single space. Occurrences may overlap. The empty
    phrase holds a language's total word count, even below ``min_count``. A null ``lang`` becomes
    ``UNKNOWN_LANGUAGE``.

    Null and empty texts contribute nothing, and long texts are not truncated. Duplicate rows and rows
    without an id are all counted. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        row_key().alias("key"),
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    by_shard = texts.groupBy(pmod("key", lit(settings.shards)))
    shard_sizes = dict(by_shard.agg(F.sum(octet_length("text") + 1)).collect())
    buckets = math.ceil(max(shard_sizes.values(), default=1) / settings.block_bytes)
    num_partitions = buckets * settings.shards
    # Both passes read the same shuffled blocks. A block's shard is its id modulo the number of shards.
    block_id = pmod("key", lit(num_partitions)).cast("int").alias("block")
    seed = xxhash64("lang").alias("seed")
    blocks = texts.select(block_id, "lang", seed, "text").repartitionById(
        num_partitions, "block"
    )

    block_counts = _count_block_phrases(blocks, buckets, settings).repartitionById(
        num_partitions, "cell"
    )
    candidates = _mine_shards(
        block_counts, local_supports(shard_sizes, settings.min_count), settings.shards
    )
    block_candidates = _candidates_by_block(
        block_counts, candidates, num_partitions, settings.shards
    )
    counts = _count_candidates(
        blocks,
        block_candidates.repartitionById(num_partitions, "block"),
        buckets,
        settings,
    )
    # Each block emits a phrase only once, so partial aggregation before the shuffle would only add overhead.
    totals = (
        counts.repartition("lang", "phrase")
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
    )
    return totals.where((col("count") >= settings.min_count) | (col("phrase") == ""))


def local_supports(shard_sizes: dict[int, int], min_count: int) -> dict[int, int]:
    """Return each shard's support threshold: its proportional share of ``min_count``, rounded up.

    A phrase below the threshold in every shard cannot be frequent.
    """
    total_size = sum(shard_sizes.values())
    return {
        shard: -(-min_count * size // total_size) for shard, size in shard_sizes.items()
    }


def _count_block_phrases(
    blocks: DataFrame, buckets: int, settings: MiningSettings
) -> DataFrame:
    """Return each block's phrase ``codes`` and ``counts`` per ``cell`` (one bucket of the block's shard)."""

    def count_block(key: tuple, texts: pa.Table) -> pa.Table:
        block_id, tables = key[0].as_py(), []
        for _, hashes in _Block(texts).occurrences(settings.max_words, buckets):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            starts = np.flatnonzero(np.diff(unique_hashes >> 32, prepend=-1))
            columns = {
                "cell": (
                    (unique_hashes[starts] >> 32) * settings.shards
                    + block_id % settings.shards
                ).astype(np.int32),
                "block": np.full(len(starts), block_id, np.int32),
                "codes": _pack_uint32(unique_hashes, starts),
                "counts": _pack_uint32(counts, starts),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    schema = "cell int, block int, codes binary, counts binary"
    return blocks.groupBy("block").applyInArrow(count_block, schema)


def _mine_shards(
    block_counts: DataFrame, supports: dict[int, int], shards: int
) -> DataFrame:
    """Return the ``codes`` that meet the local support threshold, per shard and ``bucket``."""

    def mine_cell(key: tuple, group: pa.Table) -> pa.Table:
        bucket, shard = divmod(key[0].as_py(), shards)
        codes, inverse = np.unique(
            _unpack_uint32(group["codes"])[0], return_inverse=True
        )
        totals = np.bincount(inverse, _unpack_uint32(group["counts"])[0])
        return pa.table(
            {
                "bucket": [bucket],
                "codes": _pack_uint32(codes[totals >= supports[shard]], [0]),
            }
        )

    return block_counts.groupBy("cell").applyInArrow(
        mine_cell, "bucket bigint, codes binary"
    )


def _candidates_by_block(
    block_counts: DataFrame, candidates: DataFrame, num_partitions: int, shards: int
) -> DataFrame:
    """Filter each ``block``'s ``codes`` to those that are frequent in at least one shard."""

    def filter_codes(cell_counts: pa.Table, frequent: pa.Table) -> pa.Table:
        codes, starts = _unpack_uint32(cell_counts["codes"])
        match_indices = np.flatnonzero(
            pc.is_in(pa.array(codes), pa.array(_unpack_uint32(frequent["codes"])[0]))
        )
        matched_codes = _pack_uint32(
            codes[match_indices], match_indices.searchsorted(starts)
        )
        return (
            cell_counts.select(["block"])
            .append_column("codes", matched_codes)
            .filter(pc.field("codes") != b"")
        )

    first_cell = (col("bucket") * shards).cast("int")
    replicated = candidates.select(
        explode(sequence(first_cell, first_cell + shards - 1)).alias("cell"), "codes"
    )
    by_cell = replicated.repartitionById(num_partitions, "cell").groupBy("cell")
    cogrouped = (
        block_counts.toDF(*block_counts.columns).groupBy("cell").cogroup(by_cell)
    )
    return cogrouped.applyInArrow(filter_codes, "block int, codes binary")


def _count_candidates(
    blocks: DataFrame, wanted: DataFrame, buckets: int, settings: MiningSettings
) -> DataFrame:
    """Return the text and exact count of each block's candidate phrases.

    Candidates are matched on the low bits of their codes. False positives are harmless: they are not
    frequent, so their total counts stay below ``min_count``.
    """

    def count_block(texts: pa.Table, candidates: pa.Table) -> pa.Table:
        codes, _ = _unpack_uint32(candidates["codes"])
        bit_mask = (1 << (_MARKS_PER_CANDIDATE * len(codes)).bit_length()) - 1
        is_candidate = np.zeros(bit_mask + 1, bool)
        is_candidate[codes & bit_mask] = True
        block = _Block(texts)
        occurrences = block.occurrences(settings.max_words, buckets)
        return pa.concat_tables(
            block.count(
                starts[is_candidate[hashes & bit_mask]]
                for starts, hashes in occurrences
            )
        )

    cogrouped = (
        blocks.toDF(*blocks.columns).groupBy("block").cogroup(wanted.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        count_block, "lang string, phrase string, count bigint"
    )


class _Block:
    """A tokenized block of texts: each word's id, its language, and whether a phrase can continue past it."""

    def __init__(self, texts: pa.Table):
        words = Words.split(
            [text.lower() for text in to_utf8_list(texts["text"])], _IN_WORD
        )
        ids_by_text, self.vocabulary = words.numbered()
        languages = texts["lang"].combine_chunks().dictionary_encode()
        self.ids = ids_by_text.values
        self.languages = languages.dictionary
        self.language_ids = np.repeat(languages.indices.to_numpy(), ids_by_text.counts)
        self.seeds = np.zeros(len(self.languages), np.uint64)
        self.seeds[languages.indices.to_numpy()] = (
            texts["seed"].to_numpy().view(np.uint64)
        )
        break_offsets = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_BREAK), bool)
        )
        continues_phrase = np.ones(len(self.ids) + 1, bool)
        continues_phrase[words.starts.searchsorted(break_offsets)] = False
        self.runs_on = continues_phrase[1:]

    def occurrences(
        self, max_words: int, buckets: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions and hashes (``bucket << 32 | code``) for each phrase length."""
        word_bytes = utf8_bytes(self.vocabulary)
        byte_hashes = splitmix64_finalize(
            (concat_ranges(1, word_bytes.counts) << 8 | word_bytes.values).view(
                np.uint64
            )
        )
        word_hashes = np.add.reduceat(byte_hashes, word_bytes.offsets[:-1])[self.ids]
        starts = np.arange(len(self.ids))
        hashes = self.seeds[self.language_ids]
        for last_offset in range(max_words):
            hashes = splitmix64_finalize(hashes + word_hashes[starts + last_offset])
            yield starts, (hashes % np.uint64(buckets << 32)).view(np.int64)
            can_extend = self.runs_on[starts + last_offset]
            starts = starts[can_extend]
            hashes = hashes[can_extend]

    def count(self, starts_by_length: Iterable[np.ndarray]) -> Iterator[pa.Table]:
        """Yield word totals per language, then counts of the phrases at the given start positions.

        An n-gram is counted only if both of its (n-1)-grams were. Phrase ids are derived from the prefix
        id and the last word id, so hash collisions cannot merge distinct phrases.
        """
        totals = np.bincount(self.language_ids, minlength=len(self.languages))
        yield pa.table(
            {
                "lang": self.languages,
                "phrase": pa.repeat("", len(totals)),
                "count": totals,
            }
        )
        phrase_ids = self.language_ids.astype(np.int64)
        for last_offset, starts in enumerate(starts_by_length):
            if last_offset:
                starts = starts[
                    (phrase_ids[starts] >= 0) & (phrase_ids[starts + 1] >= 0)
                ]
            phrase_keys = (
                phrase_ids[starts] * len(self.vocabulary)
                + self.ids[starts + last_offset]
            )
            phrase_ids = np.full(len(self.ids), -1)
            _, phrase_ids[starts], counts = np.unique(
                phrase_keys, return_inverse=True, return_counts=True
            )
            start_by_phrase = np.empty(len(counts), np.int64)
            start_by_phrase[phrase_ids[starts]] = starts
            words = [
                self.vocabulary.take(self.ids[start_by_phrase + offset])
                for offset in range(last_offset + 1)
            ]
            languages = self.languages.take(self.language_ids[start_by_phrase])
            yield pa.table(
                {
                    "lang": languages,
                    "phrase": pc.binary_join_element_wise(*words, " "),
                    "count": counts,
                }
            )


def _pack_uint32(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Pack the low 32 bits of ``values`` into binary rows beginning at the indices in ``starts``.

    Spark transfers binary values faster than arrays.
    """
    offsets = 4 * np.append(starts, len(values)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint32))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_uint32(rows: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``_pack_uint32`` into its values and row start indices."""
    data = utf8_bytes(rows.combine_chunks())
    return data.values.view(np.uint32), data.offsets[:-1] // 4
