"""Filter documents by word statistics and by the likelihood ratio of trusted documents to the raw corpus.

Both distributions are modelled as multinomials over hashed n-grams (Xie et al., 2023): unigrams, bigrams,
and the last characters of each bigram's words, which detect trailing junk characters regardless of the
word. All logic uses native Spark expressions, and no text is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.frames import bind, constant_array, row_key, sample_ids
from panelcast.llm.words import WORD, split_words, text_or_empty
from panelcast.sources.scratch import materialize

BUCKETS = 1 << 14
MAX_TRUSTED = 1_000_000
# Store log ratios as fixed-point integers (millionths) so that scores do not depend on summation order.
RATIO_UNITS = 1_000_000
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, repeated-word percentage and log ratio that a document must meet.

    A log ratio of 0 means a text is equally likely under the trusted and corpus models. The default is
    negative because good documents outside the trusted set also use n-grams that the set happens to lack.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
    smoothing: float = 2.0,
) -> list[int]:
    """Return each bucket's log ratio of trusted to corpus probability, scaled by ``RATIO_UNITS``.

    All n-grams in ``docs`` are counted in one pass. ``trusted`` lists ``doc_id`` values, of which a
    deterministic sample of at most ``max_trusted`` is broadcast. Trusted counts are smoothed towards the
    corpus with ``smoothing`` pseudo-counts per bucket, so every log ratio is 0 without trusted documents.
    """
    trusted_flags = broadcast(
        sample_ids(trusted, max_trusted).withColumn("is_trusted", lit(True))
    )
    tokenized = docs.select("doc_id", split_words("text").alias("words")).join(
        trusted_flags, "doc_id", "left"
    )
    bigrams = tokenized.select("is_trusted", inline(_word_bigrams(col("words"))))
    ngrams = bigrams.select(
        "is_trusted", explode(array(_ngram_buckets(buckets))).alias("bucket")
    )
    counts = materialize(
        ngrams.groupBy("bucket").agg(
            count("*").alias("raw"), count("is_trusted").alias("target")
        )
    )

    raw_total, target_total = (
        total or 0 for total in counts.agg(F.sum("raw"), F.sum("target")).first()
    )
    pseudo_count = smoothing * buckets
    p_raw = col("raw") / raw_total
    p_target = (col("target") + pseudo_count * p_raw) / (target_total + pseudo_count)
    ratios = dict(
        counts.select(
            "bucket", F.round(RATIO_UNITS * log(p_target / p_raw)).cast("bigint")
        ).collect()
    )
    return [ratios.get(bucket, 0) for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, word statistics, mean ``log_ratio`` per n-gram and filter flags.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts characters from ``SYMBOLS``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` marks rows that fail the word rules, and
    ``kept`` marks rows that pass all rules.

    Null and empty texts get 0 for every metric and fail the length rule. Long texts are not truncated.
    Thresholds are inclusive. Duplicate rows and rows without an id each get an output row. Other columns
    are ignored, and empty input returns an empty result.
    """
    text, words = col("text"), col("words")
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), text_or_empty().alias("text")
    )
    tokenized = texts.withColumn("words", split_words(text)).withColumn(
        "windows", _sorted_trigrams(words)
    )
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_dup_lines": bind(
            nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    with_metrics = tokenized.withColumns(
        {name: metric.cast("bigint") for name, metric in metrics.items()}
    )

    # Explode to one row per word to keep lookups in codegen; partial aggregation collapses them before the shuffle.
    ratio_lookup = constant_array(log_ratios)
    ratios = [ratio_lookup[bucket] for bucket in _ngram_buckets(len(log_ratios))]
    scored = (
        with_metrics.select(
            "doc_id", "row_key", *metrics, inline_outer(_word_bigrams(words))
        )
        .groupBy("doc_id", "row_key", *metrics)
        .agg(
            (F.sum(sum(ratios)) / (count("*") * len(ratios) * RATIO_UNITS)).alias(
                "log_ratio"
            ),
            count_if(col("following").isNull()).alias("copies"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "doc_id",
            *metrics,
            when(col("n_words") > 0, col("log_ratio"))
            .otherwise(0.0)
            .alias("log_ratio"),
        )
    )

    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    failed = (col("n_words") < rules.min_words) | too_repetitive
    return scored.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (col("log_ratio") >= rules.min_log_ratio),
        }
    )


def _word_bigrams(words: Column) -> Column:
    """Pair each ``word`` with the ``following`` word, which is null at the end of the text."""
    return arrays_zip(
        words.alias("word"), F.slice(words, 2, size(words)).alias("following")
    )


def _ngram_buckets(buckets: int) -> list[Column]:
    bigram = [col("word"), col("following")]
    ngrams = [
        bigram[:1],
        bigram,
        [lit("endings"), *(substring(word, -1, 1) for word in bigram)],
    ]
    return [pmod(F.hash(*ngram), lit(buckets)) for ngram in ngrams]


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram's 64-bit ``hash`` and ``start`` index, sorted so that duplicates are adjacent."""

    def build_trigrams(tokens: Column) -> Column:
        def hash_trigram(third: Column, start: Column) -> Column:
            return struct(
                xxhash64(tokens[start], tokens[start + 1], third).alias("hash"),
                start.alias("start"),
            )

        return transform(F.slice(tokens, 3, size(tokens)), hash_trigram)

    return sort_array(bind(words, build_trigrams))


def _count_repeated_words(trigrams: Column) -> Column:
    def repeated_starts(hashes: Column) -> Column:
        def is_duplicate(_: Column, index: Column) -> Column:
            return (hashes[index] == get(hashes, index - 1)) | (
                hashes[index] == get(hashes, index + 1)
            )

        return F.filter(trigrams["start"], is_duplicate)

    covered = transform(
        bind(trigrams["hash"], repeated_starts),
        lambda start: array(start, start + 1, start + 2),
    )
    return size(array_distinct(flatten(covered)))
