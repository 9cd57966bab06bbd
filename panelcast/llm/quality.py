"""Classify document quality from text features and host- and folder-level priors.

A logistic regression on text statistics gives each document a likelihood ratio. Its prior comes from
the other documents in its folder, shrunk towards the host rate, which is in turn shrunk towards the
corpus rate. The shrinkage strength is estimated from the corpus (empirical Bayes), so site priors have
no effect when sites do not differ in quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.arrays import (
    NON_SPACE,
    Ragged,
    hash_words,
    hash_shingles,
    utf8_bytes,
)
from panelcast.llm.batches import map_texts
from panelcast.llm.frames import labelled_sample
from panelcast.llm.shrinkage import shrink_to_prior, with_leave_one_out_stats
from panelcast.sources.scratch import materialize

MAX_EXAMPLES = 20_000
# Bounds on prior strength: the weight, in documents, of the parent group's rate against a site's own.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e9
# Clip site priors away from 0 and 1 so that strong text evidence can still override them.
MIN_PRIOR = 0.02

# Character classes whose frequencies are features: uppercase, digits, punctuation, emphasis, symbols.
CHARACTER_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
)
FEATURE_COUNT = len(CHARACTER_KINDS) + 5


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log likelihood ratio is ``features @ weights + offset``.

    ``prior`` is the fraction of positive (good) labels.
    """

    weights: np.ndarray
    offset: float
    prior: float

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return the log likelihood ratio of each text, or null if it has no words."""
        features = text_features(texts)
        return pa.array(
            (features * self.weights).sum(axis=1) + self.offset,
            mask=~features.any(axis=1),
        )


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute language-independent features over each full text. Texts without words get all zeros."""
    words = hash_words(texts)
    text_bytes = utf8_bytes(texts)
    raw_bytes = text_bytes.values.tobytes()

    def count_bytes(lookup_table: bytes) -> np.ndarray:
        return text_bytes.sums(
            np.frombuffer(raw_bytes.translate(lookup_table), np.uint8)
        )

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return (items.counts - items.distinct().counts) / np.maximum(items.counts, 1)

    non_space_count = count_bytes(NON_SPACE)
    word_count = np.maximum(words.counts, 1)
    char_counts = [
        count_bytes(bytes(value in char_class for value in range(256)))
        for char_class in CHARACTER_KINDS
    ]
    is_consecutive_repeat = np.append(
        False, (np.diff(words.values) == 0) & (np.diff(words.owners) == 0)
    )
    ratios = [
        *(count / np.maximum(non_space_count, 1) for count in char_counts),
        words.sums(is_consecutive_repeat) / word_count,
        duplicate_ratio(words),
        duplicate_ratio(hash_shingles(words, 3)),
    ]
    return np.column_stack(
        [*ratios, np.log1p(words.counts), np.log1p(non_space_count / word_count)]
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on the documents in ``labels`` (``doc_id`` and ``label``: 1 for good, 0 for bad).

    The prior uses all labels, while the regression is fitted on at most ``max_examples`` documents.
    Null labels are ignored. Returns a neutral model unless both classes are present.
    """

    def extract_features(texts: pa.Array) -> pa.ListArray:
        return Ragged.from_counts(
            text_features(texts).ravel(), [FEATURE_COUNT] * len(texts)
        ).to_arrow()

    sample = labelled_sample(docs, labels, max_examples)
    examples = sample.select(
        "doc_id",
        "label",
        map_texts("text", extract_features, "array<double>").alias("features"),
    )
    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    is_good = table["label"].to_numpy()
    if len(np.unique(is_good)) < 2:
        return QualityModel(np.zeros(FEATURE_COUNT), 0.0, 0.5)

    features = Ragged.from_arrow(table["features"]).values.reshape(-1, FEATURE_COUNT)
    weights, intercept = _fit_logistic_regression(features, is_good)
    bad_count, good_count = labels.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    sample_log_odds = np.log(is_good.mean() / (1 - is_good.mean()))
    return QualityModel(
        weights,
        float(intercept - sample_log_odds),
        good_count / (bad_count + good_count),
    )


def classify_quality(
    texts: DataFrame,
    model: QualityModel,
    id_cols: Sequence[str] = ("doc_id",),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``id_cols``, ``text_score``, ``site_prior``, combined ``score`` and ``kept`` flag.

    ``texts`` must have ``text``, ``host`` and ``folder``, as produced by ``panelcast.llm.web``; other
    columns are ignored. A row without a folder or host falls back to the parent level's prior. Texts
    without words, including null and empty ones, score 0. ``threshold`` is inclusive, so by default a
    neutral model keeps all texts that have words.

    Long texts are not truncated. Duplicate rows and rows without an id are all counted, and empty input
    returns an empty result. Only a few numeric values per row are shuffled.
    """
    scored = texts.select(
        struct(*id_cols).alias("ids"),
        xxhash64(*id_cols, "text").alias("row_key"),
        "host",
        "folder",
        map_texts("text", model.evidence, "double").alias("evidence"),
    )
    # Exclude texts without words from site statistics, since they carry no signal about the site.
    host = when(col("evidence").isNotNull(), col("host"))
    evidence = materialize(
        scored.select(
            "ids",
            "row_key",
            "evidence",
            host.alias("host"),
            concat(host, lit("/"), "folder").alias("folder"),
            array(_bayes_update(lit(model.prior))).alias("shares"),
        )
    )

    text_score = col("shares")[0]
    score_sum, scored_count = evidence.agg(
        F.sum(text_score), F.count("evidence")
    ).first()
    prior = lit(
        [
            ((score_sum or 0) + MIN_STRENGTH * model.prior)
            / (scored_count + MIN_STRENGTH)
        ]
    )
    levels = ["host", "folder"]
    site_stats = materialize(with_leave_one_out_stats(evidence, levels, 1))
    for level in levels:
        prior = shrink_to_prior(
            level, prior, estimate_prior_strength(site_stats, level, prior[0])
        )

    clipped_prior = least(greatest(prior[0], lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    score = _bayes_update(col("site_prior"))
    return site_stats.withColumn("site_prior", clipped_prior).select(
        "ids.*",
        text_score.alias("text_score"),
        "site_prior",
        score.alias("score"),
        (score >= threshold).alias("kept"),
    )


def estimate_prior_strength(df: DataFrame, level: str, parent_prior: Column) -> float:
    """Estimate the strength of the beta prior on a level's group rates by the method of moments.

    Under a prior of strength ``s``, the within-group correlation between documents is ``1 / (s + 1)``.
    """
    peers = col(f"{level}_peers")
    resid = col("shares")[0] - parent_prior
    peer_resid = peers["shares"][0] / peers["count"] - parent_prior
    variance, covariance = (
        df.where(peers["count"] > 0)
        .agg(F.sum(resid**2), F.sum(resid * peer_resid))
        .first()
    )
    if not covariance or covariance < 0:
        return MAX_STRENGTH
    return min(max(variance / covariance - 1, MIN_STRENGTH), MAX_STRENGTH)


def _bayes_update(prior: Column) -> Column:
    """Compute the posterior from ``prior`` and the row's ``evidence``, a log likelihood ratio."""
    return coalesce(prior / (prior + (1 - prior) * exp(-col("evidence"))), lit(0.0))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by Newton's method, with an L2 penalty on the standardised weights."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    penalty = np.diag([*[ridge] * features.shape[1], 1e-3])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + penalty @ weights
        )
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / std
    return coefficients, weights[-1] - mean @ coefficients
