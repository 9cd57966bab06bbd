import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelcast.llm import jobs, web
from panelcast.llm.quality import (
    FEATURE_COUNT,
    QualityModel,
    classify_quality,
    estimate_prior_strength,
    fit_quality_model,
)
from panelcast.llm.shrinkage import with_leave_one_out_stats
from tests.builders import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import LABELS_SCHEMA, make_edge_case_rows, with_clashing_columns

TEXTS_SCHEMA = "doc_id bigint, text string, host string, folder string"
# This model uses only the uppercase ratio: 0 scores as good, 1 as poor and 0.5 as ambiguous.
UPPERCASE_MODEL = QualityModel(-20.0 * np.eye(FEATURE_COUNT)[0], offset=10.0, prior=0.5)
GOOD, POOR, OPEN = "fine", "JUNK", "soSO"


def test_site_prior_shifts_ambiguous_scores_according_to_site_evidence(spark):
    site_rows = (
        [(GOOD, "good", "news")] * 60
        + [(POOR, "good", "ads")] * 20
        + [(POOR, "poor", None)] * 40
    )
    site_rows += [(POOR, "sparse", None)]
    cases = [
        (OPEN, "good", "news"),
        (OPEN, "good", "unseen"),
        (OPEN, None, None),
        (OPEN, "sparse", None),
        (OPEN, "good", "ads"),
        (OPEN, "poor", None),
        (GOOD, "poor", None),
        (POOR, "good", "news"),
    ]
    texts = create_df(
        spark,
        TEXTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(cases + site_rows)],
    )
    scores = [
        score
        for _, score in to_sorted_tuples(
            classify_quality(texts, UPPERCASE_MODEL), "doc_id", "score"
        )
    ]
    assert scores[:6] == sorted(scores[:6], reverse=True) and len(set(scores[:6])) == 6
    assert (
        scores[0] > 0.9
        and scores[2] == pytest.approx(0.5, abs=0.01)
        and scores[3] > 0.3
        and scores[5] < 0.1
    )
    assert scores[6] > 0.99 and scores[7] < 0.01


def test_scores_match_reference_shrinkage(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(300):
        host, folder = rng.randrange(12), rng.randrange(3)
        text = rng.choices([GOOD, POOR, OPEN], [1 + host + 9 * folder, 6, 2])[0]
        rows.append(
            (doc_id, text, str(host) if host else None, str(folder) if folder else None)
        )
    logits = np.array([{GOOD: 10, POOR: -10, OPEN: 0}[row[1]] for row in rows])
    probs = 1 / (1 + np.exp(-logits))
    prior = np.full(len(rows), (probs.sum() + 1) / (len(rows) + 2))
    for site_keys in ([row[2:3] for row in rows], [row[2:] for row in rows]):
        is_peer = np.array(
            [
                [None not in key and key == other_key for other_key in site_keys]
                for key in site_keys
            ]
        )
        np.fill_diagonal(is_peer, False)
        n_peers = is_peer.sum(axis=1)
        peer_sum = is_peer @ probs
        residual = (probs - prior)[n_peers > 0]
        peer_residual = (peer_sum / np.maximum(n_peers, 1) - prior)[n_peers > 0]
        strength = residual @ residual / (residual @ peer_residual) - 1
        assert 2 < strength < 1000
        prior = (peer_sum + strength * prior) / (n_peers + strength)
    scores = [
        score
        for _, score in to_sorted_tuples(
            classify_quality(create_df(spark, TEXTS_SCHEMA, rows), UPPERCASE_MODEL),
            "doc_id",
            "score",
        )
    ]
    assert scores == pytest.approx(prior / (prior + (1 - prior) * np.exp(-logits)))


@pytest.mark.parametrize(
    ("true_strength", "low", "high"), [(4, 3, 5.5), (30, 18, 55), (1e9, 150, 1e9)]
)
def test_recovers_prior_strength(spark, true_strength, low, high):
    rng = random.Random(1)
    rates = [
        rng.betavariate(0.7 * true_strength, 0.3 * true_strength) for _ in range(500)
    ]
    rows = [(i, i % 500, [float(rng.random() < rates[i % 500])]) for i in range(15_000)]
    site_stats = with_leave_one_out_stats(
        create_df(spark, "row_key bigint, host int, shares array<double>", rows),
        ["host"],
        1,
    )
    assert low <= estimate_prior_strength(site_stats, "host", lit(0.7)) <= high


def test_classifies_held_out_sample_documents(spark, medium_tables):
    docs = jobs.read_table(spark, medium_tables, "documents")
    labels = jobs.read_labels(spark, medium_tables, "quality")
    predictions = classify_quality(
        web.from_documents(docs),
        fit_quality_model(docs, labels.where("doc_id % 2 = 0")),
    )
    held_out = predictions.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    assert (held_out.kept == held_out.label).groupby(held_out.label).mean().min() > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (5, None), (None, 1)]], ids=["no labels", "one class"]
)
def test_neutral_model_keeps_all_non_blank_texts(spark, odd_docs, labels):
    predictions = classify_quality(
        web.from_documents(odd_docs),
        fit_quality_model(odd_docs, create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert to_sorted_tuples(predictions.where("NOT kept"), "doc_id", "score") == [
        (None, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert to_sorted_tuples(predictions.where("kept"), "score") == [(0.5,)] * (
        len(make_edge_case_rows()) - 4
    )


def test_fit_and_classify_handle_edge_case_rows(spark, odd_docs, no_docs):
    model = fit_quality_model(
        odd_docs,
        create_df(
            spark,
            LABELS_SCHEMA,
            [(1, 1), (1, 1), (2, 0), (3, 0), (5, 0), (7, 1), (9, 0)],
        ),
    )
    predictions = classify_quality(
        with_clashing_columns(web.from_documents(odd_docs)), model
    )
    assert predictions.where("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert to_sorted_tuples(
        predictions.where("doc_id IN (1, 9)"), "doc_id", "kept"
    ) == [(1, True)] * 3 + [(9, False)]
    assert classify_quality(web.from_documents(no_docs), model).isEmpty()


def test_job_classifies_all_documents_and_pages(spark, small_tables):
    counts = (
        jobs.quality_classifier(spark, small_tables)
        .selectExpr("count(doc_id)", "count(page_id)")
        .first()
    )
    assert list(counts) == [
        jobs.read_table(spark, small_tables, name).count()
        for name in ("documents", "pages")
    ]
