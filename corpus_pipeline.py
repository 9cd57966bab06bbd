"""From raw documents to token ids for training: filter by language and quality, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the data directory containing the training
tables for the two classifiers. All stages except the last preserve the input columns, including any extra ones.
Empty input produces empty output. See the operators in ``panelcast.llm`` for tie-breaking and null handling.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.llm import jobs, web
from panelcast.llm.batches import small_batches
from panelcast.llm.frames import filter_by_row_keys, row_key
from panelcast.llm.jaccard_join import drop_near_duplicates
from panelcast.llm.language import (
    FusionSettings,
    fit_language_model,
    identify_languages,
)
from panelcast.llm.mixing import measure_documents
from panelcast.llm.quality import classify_quality
from panelcast.llm.tokenization import Tokenizer, tokenize_documents
from panelcast.session import build_session
from panelcast.sources.filesystem import temporary_scope
from panelcast.sources.scratch import create_scratch_folder


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter documents to ``languages``, which defaults to the languages in the corpus.

    Rows whose text contains no letters, including null or empty text, are also dropped.
    """
    with small_batches(spark):
        model = fit_language_model(jobs.read_table(spark, sf_dir, "documents"))
        predictions = identify_languages(
            _texts_with_row_key(docs),
            model,
            ["row_key"],
            FusionSettings(languages=languages),
        )
    return _drop_rejected(docs, predictions)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that have no words or are classified as low quality (probability > 0.5) by text and source."""
    with small_batches(spark):
        predictions = classify_quality(
            _texts_with_row_key(docs),
            jobs.train_quality_model(spark, sf_dir),
            ["row_key"],
        )
    return _drop_rejected(docs, predictions)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicate documents, keeping one row with the smallest id per cluster.

    Near-duplicates are linked by the Jaccard similarity of their five-word shingles, with a threshold of 0.8.
    """
    with small_batches(spark):
        return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that every source, including the null source, meets its target."""
    return jobs.standard_mix(measure_documents(docs)).sample(docs)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id``, ``ids`` and ``n_tokens``.

    Null or empty text produces no token ids.
    """
    return tokenize_documents(docs, tokenizer or jobs.default_tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output as Parquet for the next to read.

    Each output goes to a new directory, named after its stage, under ``output_dir`` or the shared scratch space.
    A stage's temporary tables are released as soon as its output is written. The tokenizer is loaded first to
    fail fast if the model is missing.
    """
    tokenizer = jobs.default_tokenizer(spark, model_path)
    stage_kwargs = {
        keep_known_languages: {"languages": languages},
        tokenize: {"tokenizer": tokenizer},
    }
    output_root = output_dir or create_scratch_folder(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_scope():
            stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})).write.parquet(
                f"{output_root}/{name}"
            )
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _texts_with_row_key(docs: DataFrame) -> DataFrame:
    return web.from_documents(docs).withColumn("row_key", row_key())


def _drop_rejected(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Drop rejected rows with an anti join; rows with the same id and text are all dropped if any is rejected."""
    return filter_by_row_keys(docs, predictions.where(~col("kept")), "anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep, such as en de; by default all known",
    )
    parser.add_argument(
        "--model-path",
        help="a SentencePiece model; by default the one in $TOKENIZER_DIR",
    )
    given = parser.parse_args()
    run(
        build_session(),
        given.data_dir,
        given.output_dir,
        given.languages,
        given.model_path,
    ).show(truncate=60)
