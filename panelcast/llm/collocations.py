"""Rank collocations in each language by the association strength of their words.

The score is the symmetric conditional probability (Silva and Lopes, 1999) at the phrase's lowest-scoring
split point: P(right | left) * P(left | right).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.frames import join_lookup, salt_count
from panelcast.llm.phrase_counts import MiningSettings, frequent_phrases
from panelcast.sources.scratch import materialize

SCORE_UNITS = 1_000_000
_BANDS_PER_DOUBLING = 8
_MERGE_BATCH_SIZE = 32


def mine_collocations(
    docs: DataFrame,
    settings: MiningSettings = MiningSettings(),
    top_k: int = 2000,
    nested_percent: int = 50,
) -> DataFrame:
    """Return the ``top_k`` collocations for each language.

    ``docs`` must have ``doc_id``, ``text`` and ``lang``; other columns are ignored. The output has ``lang``,
    ``rank``, the ``score_phrases`` columns and ``n_words``, the language's total word count. Ranks start at 1
    and are ordered by descending score, then descending count, then the phrase's UTF-8 bytes.

    A null ``lang`` is treated as ``und``, and languages with no frequent phrases are omitted. Null and empty
    texts contribute nothing, and long texts are not truncated. Duplicate rows and rows with null ids are all
    counted. Empty input produces empty output.
    """
    counts = materialize(frequent_phrases(docs, settings))
    ranked = _top_k_per_language(
        materialize(score_phrases(counts, nested_percent)), top_k
    )
    totals = counts.where(col("phrase") == "").select(
        "lang", col("count").alias("n_words")
    )
    rank = col("rank").cast("bigint").alias("rank")
    return ranked.join(totals, "lang").select(
        "lang",
        rank,
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "score",
        "n_words",
    )


def score_phrases(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score every phrase of two or more words in the materialized output of ``frequent_phrases``.

    ``cut`` is the number of words before the lowest-scoring split (the earliest on ties), and ``left_count``
    and ``right_count`` are the frequencies of its two subphrases. ``score`` is scaled by ``SCORE_UNITS`` and
    floored using exact arithmetic. A nested phrase is excluded if a longer phrase containing it has at least
    ``nested_percent`` percent of its count.
    """
    words, cut = col("words"), col("cut")
    phrases = counts.withColumn("words", split("phrase", " ")).where(size(words) > 1)
    split_parts = array(F.slice(words, 1, cut), F.slice(words, cut + 1, size(words)))
    subphrases = (
        phrases.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
        .select(
            "lang",
            "phrase",
            "count",
            "cut",
            posexplode(split_parts).alias("side", "part"),
        )
        .withColumns({"part": array_join("part", " "), "salt": _salt(counts)})
    )
    # Common words are hot join keys, so look up their counts once per salt instead of once per phrase.
    lookup = counts.select(
        "lang", col("phrase").alias("part"), col("count").alias("part_count")
    )
    parts = (
        subphrases.groupBy("lang", "part", "salt")
        .agg(F.max("count").alias("longer"))
        .join(lookup, ["lang", "part"])
    )
    parts = materialize(parts)

    left, right = (
        F.max(when(col("side") == side, col("part_count"))) for side in (0, 1)
    )
    score = call_function(
        "div",
        _to_decimal("count") * _to_decimal("count") * SCORE_UNITS,
        _to_decimal(left) * _to_decimal(right),
    )
    weakest_splits = (
        subphrases.join(parts, ["lang", "part", "salt"])
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(left.alias("left_count"), right.alias("right_count"), score.alias("score"))
        .groupBy("lang", "phrase", "count")
        .agg(
            F.min(struct("score", "cut", "left_count", "right_count")).alias("weakest")
        )
    )
    # Checking prefixes and suffixes is enough: any subphrase of a frequent phrase is a prefix or suffix
    # of a phrase that is at least as frequent.
    is_nested = col("part").contains(" ") & (
        _to_decimal("longer") * 100 >= _to_decimal("part_count") * nested_percent
    )
    nested_phrases = parts.where(is_nested).select("lang", col("part").alias("phrase"))
    return weakest_splits.join(nested_phrases, ["lang", "phrase"], "anti").select(
        "lang", "phrase", "count", "weakest.*"
    )


def _top_k_per_language(scored: DataFrame, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` rows with their ``rank``, without shuffling a whole language to one task.

    A coarse histogram gives a lower bound on qualifying scores. Any number of phrases may tie above it,
    so the remaining rows are ranked in hash buckets whose top rows are then merged in batches.
    """
    score_bin = floor(_BANDS_PER_DOUBLING * log2(col("score") + 1))
    histogram = scored.groupBy("lang", score_bin).agg(
        F.count("*").alias("phrases"), F.min("score").alias("lowest")
    )
    count_above = F.sum("phrases").over(
        Window.partitionBy("lang").orderBy(desc("lowest"))
    ) - col("phrases")
    top_bins = histogram.withColumn("better", count_above).where(col("better") < top_k)
    min_scores = materialize(
        top_bins.groupBy("lang").agg(F.min("lowest").alias("lowest"))
    )
    ranked = join_lookup(scored, min_scores, "lang", "phrase").where(
        col("score") >= col("lowest")
    )
    n_buckets = salt_count(scored)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("count"), "phrase")
        )
        ranked = ranked.withColumn("rank", rank).where(col("rank") <= top_k)
        if n_buckets == 1:
            return ranked
        n_buckets = -(-n_buckets // _MERGE_BATCH_SIZE)


def _salt(df: DataFrame) -> Column:
    return pmod(xxhash64("phrase"), lit(salt_count(df)))


def _to_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that products are exact up to 38 digits."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19, 0)")
