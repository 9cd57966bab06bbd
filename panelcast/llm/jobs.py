"""Jobs that run each corpus operator on the full tables in a data directory, using production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``), ``pages.parquet`` (``page_id``, ``url``, ``html``) and
``conversations.parquet`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
    xxhash64,
)

from panelcast.llm import web
from panelcast.llm.chat_events import turns_to_events
from panelcast.llm.chat_format import format_chats
from panelcast.llm.collocations import mine_collocations
from panelcast.llm.jaccard_join import JoinSettings, jaccard_classes
from panelcast.llm.language import fit_language_model, identify_languages
from panelcast.llm.license_templates import COMMON_NAMES
from panelcast.llm.licenses import build_license_index, scan_licenses
from panelcast.llm.mixing import (
    Mix,
    MixSettings,
    measure_documents,
    plan_mix,
    assign_round_robin_weights,
)
from panelcast.llm.quality import QualityModel, classify_quality, fit_quality_model
from panelcast.llm.quality_rules import apply_quality_rules, fit_log_ratios
from panelcast.llm.sharding import assign_shards, shard_key, text_size
from panelcast.llm.tokenization import Tokenizer, decode, encode, load_tokenizer
from panelcast.llm.toxicity import fit_toxicity, score_toxicity
from panelcast.llm.words import text_or_empty
from panelcast.sources.scratch import materialize

TOKENIZER_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixSettings(budget=1.5, max_epochs=2)
_TEXT_IDS = ("doc_id", "page_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def default_tokenizer(spark: SparkSession, model_path: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``model_path``, falling back to ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    if not (model_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the path of a SentencePiece model, or set TOKENIZER_DIR to {TOKENIZER_FILE}'s folder."
        )
    return load_tokenizer(
        spark, model_path or f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(
        read_table(spark, data_dir, "documents"),
        read_labels(spark, data_dir, "quality"),
    )


def standard_mix(doc_stats: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights of 5, 2, 1 and at most two epochs."""
    return plan_mix(
        doc_stats, assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS), MIX
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions or quotes; ``score`` is the highest match score.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only mentions of the three common license names.
    """
    docs = read_table(spark, data_dir, "documents")
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(COMMON_NAMES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(docs, build_license_index(docs)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the ids for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_labels(spark, data_dir, "toxic").where(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and check whether decoding its ``ids`` reproduces the original text."""
    tokenizer = default_tokenizer(spark, model_path)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        encode("text", tokenizer).alias("ids"),
    )
    is_lossless = xxhash64(decode("ids", tokenizer)) == col("text_hash")
    return encoded.select(
        "doc_id", "ids", size("ids").alias("n_tokens"), is_lossless.alias("round_trip")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document (``doc_id``) and every raw page (``page_id``)."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(
        _read_documents_and_pages(spark, data_dir), model, _TEXT_IDS
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Build a manifest of shards balanced by byte size, with each document's shard, slot, size and checksum.

    Adding a shard moves every shard boundary, so ``grown_shard`` is always null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        shard_key().alias("key"),
    )
    sharded = assign_shards(materialize(records), n_shards, col("key"), col("size"))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count under ``standard_mix``, with its source's actual and target word counts."""
    doc_stats = measure_documents(read_table(spark, data_dir, "documents"))
    return standard_mix(doc_stats).allocate(doc_stats)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the word rules and likelihood ratio to every document, using positive labels as the reference set."""
    docs = read_table(spark, data_dir, "documents")
    positive_labels = read_labels(spark, data_dir, "quality").where(col("label") == 1)
    return apply_quality_rules(docs, fit_log_ratios(docs, positive_labels))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_classes(
        read_table(spark, data_dir, "documents"), JoinSettings(width=4, threshold=0.85)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the quality of every document (``doc_id``) and every raw page (``page_id``)."""
    return classify_quality(
        _read_documents_and_pages(spark, data_dir),
        train_quality_model(spark, data_dir),
        _TEXT_IDS,
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training text, with the spans of the assistant's turns as its loss mask."""
    return format_chats(turns_to_events(read_table(spark, data_dir, "conversations")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations among bigrams and trigrams that occur at least ten times.

    ``a`` is the phrase count, ``l`` and ``r`` are the left and right subphrase counts at its lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    ranked = mine_collocations(read_table(spark, data_dir, "documents"))
    renamed = ranked.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )
    return renamed.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _read_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    return web.from_documents(docs).unionByName(
        web.from_pages(pages), allowMissingColumns=True
    )
