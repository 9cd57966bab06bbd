"""Bayesian language identification from a document's text, markup, URL and other pages on the same site.

A paragraph of text is sufficient on its own. The other signals matter for headings and one-line
pages, which are short enough to be ambiguous between languages.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelcast.llm.arrays import Ragged, hash_subwords
from panelcast.llm.batches import count_buckets_by_group, map_texts, to_struct_array
from panelcast.llm.frames import bind
from panelcast.llm.shrinkage import shrink_to_prior, with_leave_one_out_stats
from panelcast.llm.web import top_level_domain, registered_domain
from panelcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_LENGTH = 3
BUCKET_BITS = 16
# Fraction of a text's trigrams that may come from other languages, e.g. in names and quotations.
FOREIGN_SHARE = 0.05

# Country-code TLDs whose sites are mostly written in one language.
SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class FusionSettings:
    """Weights and thresholds for combining language signals.

    The odds multiply the likelihood of the language indicated by the markup or TLD. ``prior_strength`` is
    the document count at which a site's own language distribution has the same weight as its parent level's.
    ``languages`` is an optional allowlist.
    """

    markup_odds: float = 20.0
    suffix_odds: float = 5.0
    prior_strength: float = 10.0
    min_confidence: float = 0.5
    languages: Sequence[str] | None = None


@dataclass(frozen=True)
class LanguageModel:
    """Per-class log probabilities of hashed character trigrams.

    The last class is ``UNDETERMINED``. Its trigram distribution is uniform, so it scores highest for text
    in a language or script not seen in training.
    """

    classes: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's per-class likelihoods, relative to its most likely class."""
        trigrams = _trigrams(texts)
        log_likelihoods = np.column_stack(
            [
                trigrams.sums(table.take(trigrams.values))
                for table in self.log_probabilities
            ]
        )
        # Correct for overlap: each character appears in three trigrams but is a single observation.
        relative = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)) / GRAM_LENGTH
        )
        by_text = Ragged.from_counts(relative.ravel(), [len(self.classes)] * len(texts))
        return to_struct_array(
            has_letters=trigrams.counts > 0, likelihoods=by_text.to_arrow()
        )


def primary_language(tag: Column | str) -> Column:
    """Extract the lowercase primary subtag from a tag such as ``en``, ``EN-gb`` or ``en_US``; null if malformed."""
    return nullif(
        regexp_extract(lower(tag), r"\A\s*([a-z]{2,3})(?:[-_][a-z0-9]{1,8})*+\s*\z", 1),
        lit(""),
    )


def fit_language_model(
    docs: DataFrame, max_languages: int | None = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a trigram model on ``text``, using the ``primary_language`` of ``lang`` as the label.

    Rows whose ``lang`` is null, empty, malformed or ``UNDETERMINED`` are skipped as unlabelled. Each language
    uses 256 KiB in every task, so only the ``max_languages`` with the most rows are fitted, and a warning
    lists the rest. Pass ``None`` to fit all languages.
    """
    tagged = docs.select(primary_language("lang").alias("lang"), "text").where(
        col("lang") != UNDETERMINED
    )
    # Safe to collect: there are fewer than 20,000 tags of two or three letters.
    lang_counts = sorted(
        tagged.groupBy("lang").count().collect(),
        key=lambda row: (-row["count"], row.lang),
    )
    languages = sorted(row.lang for row in lang_counts[:max_languages])
    if skipped := [row.lang for row in lang_counts[len(languages) :]]:
        logger.warning(
            "Raise max_languages to learn these languages too: %s", " ".join(skipped)
        )
    labelled = tagged.where(col("lang").isin(languages))
    classes = [*languages, UNDETERMINED]
    n_buckets = 1 << BUCKET_BITS
    class_id = array_position(lit(classes), col("lang")) - 1
    counts = count_buckets_by_group(
        labelled,
        class_id,
        (len(classes), n_buckets),
        lambda texts: _trigrams(texts).values,
    )
    totals = counts.sum(axis=1, keepdims=True)
    # Good-Turing: estimate the probability mass of unseen trigrams from the fraction seen exactly once.
    unseen_mass = np.maximum(
        (1 + (counts == 1).sum(axis=1, keepdims=True)) / (1 + totals), FOREIGN_SHARE
    )
    unseen_mass = np.where(totals > 0, np.minimum(unseen_mass, 0.5), 1.0)
    probabilities = (1 - unseen_mass) * counts / np.maximum(
        totals, 1
    ) + unseen_mass / n_buckets
    return LanguageModel(classes, np.log(probabilities).astype(np.float32))


def identify_languages(
    texts: DataFrame,
    model: LanguageModel,
    id_cols: Sequence[str] = ("doc_id",),
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return each row's ``id_cols``, predicted ``language``, posterior ``confidence`` and ``kept`` flag.

    ``texts`` must have ``text``, ``host`` and ``declared_lang``, as produced by ``panelcast.llm.web``; null
    signals and other columns are ignored. The prior is the corpus language distribution, refined by
    leave-one-out statistics for the row's registered domain and then its host.

    A text with no letters (including null or empty) is undetermined with confidence 0. Ties go to the
    language that sorts first. ``kept`` is true for a known, allowed language with at least ``min_confidence``;
    a model with no trained languages keeps any text with letters. Long texts are not truncated. Duplicate
    rows and rows with null ids are all counted, and empty input produces empty output. Only a few numeric
    values per row are shuffled.
    """
    scored = texts.select(
        struct(*id_cols).alias("ids"),
        xxhash64(*id_cols, "text").alias("row_key"),
        "host",
        "declared_lang",
        top_level_domain("host").alias("suffix"),
        map_texts(
            "text", model.likelihoods, "has_letters boolean, likelihoods array<double>"
        ).alias("text"),
    )
    hint_odds = array([_odds_from_hints(name, settings) for name in model.classes])
    evidence = materialize(
        scored.select(
            "ids",
            "row_key",
            "host",
            registered_domain("host").alias("domain"),
            "text.has_letters",
            _posterior(col("text.likelihoods"), hint_odds).alias("shares"),
        )
    )

    n_classes = len(model.classes)
    totals = evidence.agg(
        *[F.sum(col("shares")[index]) for index in range(n_classes)]
    ).first()
    smoothed_counts = np.array([1 + (total or 0) for total in totals])
    prior = lit((smoothed_counts / smoothed_counts.sum()).tolist())
    levels = ["domain", "host"]
    for level in levels:
        prior = shrink_to_prior(level, prior, settings.prior_strength)
    fused = with_leave_one_out_stats(evidence, levels, n_classes).withColumn(
        "posterior", _posterior(col("shares"), prior)
    )

    top_class = element_at(
        lit(model.classes),
        array_position("posterior", array_max("posterior")).cast("int"),
    )
    language = when(col("has_letters"), top_class).otherwise(UNDETERMINED)
    confidence = when(col("has_letters"), array_max("posterior")).otherwise(0.0)
    is_identified = (language != UNDETERMINED) & (confidence >= settings.min_confidence)
    should_keep = is_identified if n_classes > 1 else col("has_letters")
    if settings.languages is not None:
        should_keep &= language.isin(list(settings.languages))
    return fused.select(
        "ids.*",
        language.alias("language"),
        confidence.alias("confidence"),
        should_keep.alias("kept"),
    )


def _trigrams(texts: pa.Array) -> Ragged:
    return next(hash_subwords(texts, [GRAM_LENGTH], BUCKET_BITS))


def _odds_from_hints(language: str, settings: FusionSettings) -> Column:
    markup_odds = when(
        col("declared_lang") == language, settings.markup_odds
    ).otherwise(1.0)
    matches_tld = col("suffix").isin(*SUFFIXES_BY_LANGUAGE.get(language, ()))
    return markup_odds * when(matches_tld, settings.suffix_odds).otherwise(1.0)


def _posterior(likelihoods: Column, prior: Column) -> Column:
    def normalize(odds: Column) -> Column:
        total = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
        return bind(
            total, lambda denominator: transform(odds, lambda x: x / denominator)
        )

    return bind(
        zip_with(likelihoods, prior, lambda likelihood, weight: likelihood * weight),
        normalize,
    )
