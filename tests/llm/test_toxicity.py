import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from panelcast.llm import jobs
from panelcast.llm.frames import labelled_sample
from panelcast.llm.toxicity import (
    BUCKET_BITS,
    SUBWORD_LENGTHS,
    fit_toxicity,
    score_toxicity,
)
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    LABELS_SCHEMA,
    numbered,
    make_edge_case_rows,
    reference_subword_hashes,
    generate_text,
)

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["blorgface", "snivvymop", "kazzwick"]
MISSPELLED_INSULTS = ["bloorgface", "snivvym0p", "KAZZWICKS"]


def generate_comment(rng, words):
    return f"{generate_text(rng, 40)} {rng.choice(words)} {generate_text(rng, 40)} {rng.choice(words)}!"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = numbered(
        spark,
        [
            generate_text(rng, 82) if i % 5 else generate_comment(rng, INSULTS)
            for i in range(400)
        ],
    )
    return fit_toxicity(
        docs,
        create_df(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(400)]),
    )


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    rng = random.Random(2)
    texts = [
        generate_comment(rng, words)
        for words in (INSULTS, MISSPELLED_INSULTS, ["marmalade"])
        for _ in range(30)
    ]
    scores = [
        score
        for _, score in to_sorted_tuples(score_toxicity(numbered(spark, texts), model))
    ]
    assert min(scores[:60]) > 0.5 > max(scores[60:])


def test_scores_match_reference_mean_pooling_and_softmax(spark, model):
    rng = random.Random(5)
    embeddings = dict(zip(model.vocabulary.buckets.tolist(), model.embeddings))
    texts = [
        f"{generate_text(rng, n_words)} {rng.choice(INSULTS + MISSPELLED_INSULTS)}"
        for n_words in range(0, 600, 20)
    ]
    for text, (_, score) in zip(
        texts, to_sorted_tuples(score_toxicity(numbered(spark, texts), model))
    ):
        buckets = reference_subword_hashes(text, SUBWORD_LENGTHS, BUCKET_BITS)
        clean_logit, toxic_logit = (
            sum(embeddings.get(bucket, 0) for bucket in buckets)
            / len(buckets)
            @ model.output
            + model.bias
        )
        assert score == pytest.approx(
            1 / (1 + np.exp(clean_logit - toxic_logit)), abs=1e-5
        )


def test_long_texts_are_not_truncated(spark, model):
    rng = random.Random(3)
    clean_text = generate_text(rng, 100_000)
    (_, clean_score), (_, toxic_score) = to_sorted_tuples(
        score_toxicity(
            numbered(spark, [clean_text, clean_text + " kazzwick" * 3000]), model
        )
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_on_text_only(odd_docs, no_docs, model):
    scores = to_sorted_tuples(score_toxicity(odd_docs, model))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (2, 3, 4)}) == 1
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(1, None), (None, 1), (5, 7)], 1 / 3), ([(1, 0)], 1 / 4)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    scores = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scores.collect()] == pytest.approx(
        [score] * len(make_edge_case_rows())
    )


def test_fit_handles_edge_case_rows(spark, odd_docs):
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(1, 0), (1, 0), (1, 1), (2, 1), (3, 0), (6, 1), (7, 0), (9, 1)],
    )
    assert all(
        0 <= row.score <= 1
        for row in score_toxicity(odd_docs, fit_toxicity(odd_docs, labels)).collect()
    )


def test_sample_is_bounded_and_keeps_minority_class(spark):
    labels = create_df(spark, LABELS_SCHEMA, [(i, int(i < 3)) for i in range(100)])
    sample = labelled_sample(numbered(spark, ["text"] * 50), labels, max_examples=10)
    assert to_sorted_tuples(sample.groupBy("label").count()) == [(0, 5), (1, 3)]


def test_predicts_held_out_labels_without_leakage(spark, medium_tables, tmp_path):
    scored = jobs.toxicity_scores(spark, medium_tables)
    labels = jobs.read_table(spark, medium_tables, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored.collect()
    )
    held_out = scored.join(labels, "doc_id").where("held_out").toPandas()
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().mean() > 0.85

    flipped = labels.join(scored, "doc_id").withColumn(
        "toxic", expr("if(held_out, 1 - toxic, toxic)")
    )
    flipped.select(labels.columns).write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read_table(spark, medium_tables, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scored)
