"""Detect license text using a positional index of each template's rarest words.

A rare word in a document generates a candidate match for each template that contains it, aligned on
that word. A candidate is accepted if the template's key phrases appear verbatim and enough of its other
words, weighted by inverse document frequency (IDF), appear at their expected relative positions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelcast.llm.arrays import ALPHANUMERIC, Ragged, hash_words, concat_ranges
from panelcast.llm.batches import count_buckets_by_group, map_texts, to_struct_array
from panelcast.llm.license_templates import TEMPLATES, Template

_SCAN_TYPE = "n_words bigint, matches array<struct<template: int, label: string, word: bigint, score: double>>"


class _Postings:
    """Positional index of license terms in a batch of texts. Positions are numbered across the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        self.words = hash_words(texts, ALPHANUMERIC)
        terms = np.searchsorted(vocabulary, self.words.values)
        positions = np.flatnonzero(
            vocabulary.take(terms, mode="clip") == self.words.values
        )
        self.terms = Ragged(
            terms[positions], np.searchsorted(positions, self.words.offsets)
        )
        self._stride = len(terms) + 1
        self._keys = np.sort(self.terms.values * self._stride + positions)

    def occurrences(self, term: int, first: np.ndarray, last: np.ndarray) -> Ragged:
        """Return the term's positions within each inclusive range from ``first`` to ``last``."""
        base = term * self._stride
        low = np.searchsorted(self._keys, base + np.clip(first, 0, self._stride))
        high = np.searchsorted(self._keys, base + np.clip(last + 1, 0, self._stride))
        counts = np.maximum(high - low, 0)
        return Ragged.from_counts(self._keys[concat_ranges(low, counts)] - base, counts)

    def everywhere(self, term: int) -> np.ndarray:
        low, high = np.searchsorted(
            self._keys, [term * self._stride, (term + 1) * self._stride]
        )
        return self._keys[low:high] - term * self._stride

    def phrase_starts(
        self, phrase: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> Ragged:
        """Like ``occurrences``, but return the start positions of a sequence of consecutive terms."""
        starts = self.occurrences(phrase[0], first, last)
        for offset, term in enumerate(phrase[1:], start=1):
            starts = starts.where(
                self.occurrences(
                    term, starts.values + offset, starts.values + offset
                ).counts
            )
        return starts

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.offsets, positions, side="right") - 1


@dataclass(frozen=True)
class _IndexedTemplate:
    terms: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    key_phrases: list[slice]


@dataclass(frozen=True)
class LicenseIndex:
    """Templates encoded against a shared, sorted ``vocabulary`` of word hashes; see ``build_license_index``."""

    vocabulary: np.ndarray
    templates: list[_IndexedTemplate]
    labels: list[str]
    min_score: float
    slack: int

    def scan(self, texts: pa.Array) -> pa.StructArray:
        postings = _Postings(texts, self.vocabulary)
        results = [self._match(template, postings) for template in self.templates]
        positions, scores = map(np.concatenate, zip(*results))
        template_ids = np.repeat(
            np.arange(len(results), dtype=np.int32),
            [len(starts) for starts, _ in results],
        )
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        scores = scores[order]
        template_ids = template_ids[order]
        offsets = postings.words.offsets
        matches = to_struct_array(
            template=template_ids,
            label=pa.array(self.labels).take(template_ids),
            word=positions - offsets[postings.text_at(positions)],
            score=scores,
        )
        matches_by_text = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(positions, offsets), pa.int32()), matches
        )
        return to_struct_array(n_words=postings.words.counts, matches=matches_by_text)

    def _match(
        self, template: _IndexedTemplate, postings: _Postings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase's position and the score for each match of the template."""
        anchor_hits = [
            postings.everywhere(template.terms[offset]) for offset in template.anchors
        ]
        positions = np.concatenate(anchor_hits)
        offsets = np.repeat(template.anchors, list(map(len, anchor_hits)))

        def get_bounds(
            origins: np.ndarray, shift: np.ndarray | int, length: int = 1
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the allowed start range for ``length`` words expected at ``origins + shift`` in the same text."""
            text_idx = postings.text_at(origins)
            first = postings.words.offsets[text_idx]
            last = postings.words.offsets[text_idx + 1] - length
            return np.maximum(origins + shift - self.slack, first), np.minimum(
                origins + shift + self.slack, last
            )

        def find_phrase_starts(
            phrase: slice, origins: np.ndarray, offset: np.ndarray | int
        ) -> Ragged:
            terms = template.terms[phrase]
            return postings.phrase_starts(
                terms, *get_bounds(origins, phrase.start - offset, len(terms))
            )

        first_phrase, *other_phrases = template.key_phrases
        candidates = np.unique(
            find_phrase_starts(first_phrase, positions, offsets).values
        )
        for phrase in other_phrases:
            candidates = candidates[
                find_phrase_starts(phrase, candidates, first_phrase.start).counts > 0
            ]
        missing_weight = np.zeros(len(candidates))
        for offset, term in enumerate(template.terms if len(candidates) else ()):
            is_missing = (
                postings.occurrences(
                    term, *get_bounds(candidates, offset - first_phrase.start)
                ).counts
                == 0
            )
            missing_weight += is_missing * template.weights[offset]
        scores = 1 - missing_weight
        return candidates[scores >= self.min_score], scores[scores >= self.min_score]


def build_license_index(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.8,
    slack: int = 4,
) -> LicenseIndex:
    """Index ``templates``, weighting each word by its inverse document frequency across ``docs``.

    A match must cover at least ``min_score`` of a template's weight, with each word within ``slack`` words
    of its expected position. The rarest words are chosen as anchors until their total weight exceeds
    ``1 - min_score``, so every match contains an anchor and none is missed.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError(
            "A licence scan needs templates, and a min_score above 0 and at most 1."
        )
    vocab = np.unique(
        np.concatenate([_hash_template_words(template.text) for template in templates])
    )

    def get_frequency_buckets(texts: pa.Array) -> np.ndarray:
        return np.append(
            _Postings(texts, vocab).terms.distinct().values,
            np.full(len(texts), len(vocab)),
        )

    doc_counts = count_buckets_by_group(
        docs, lit(0), (1, len(vocab) + 1), get_frequency_buckets
    )[0]
    idf = 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))

    def index_template(template: Template) -> _IndexedTemplate:
        word_hashes = _hash_template_words(template.text)
        key_phrases = [
            _find_phrase_span(phrase, word_hashes)
            for phrase in template.key_phrases or [template.text]
        ]
        terms = np.searchsorted(vocab, word_hashes)
        weights = idf[terms] / idf[terms].sum()
        rarest_first = np.argsort(-weights, kind="stable")
        anchor_count = 1 + np.searchsorted(
            np.cumsum(weights[rarest_first]), 1 - min_score + 1e-9
        )
        return _IndexedTemplate(
            terms, weights, rarest_first[:anchor_count], key_phrases
        )

    labels = [template.label for template in templates]
    return LicenseIndex(
        vocab, list(map(index_template, templates)), labels, min_score, slack
    )


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all license ``matches`` for every row, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters; matching ignores ASCII case and word
    separators. Each match contains its ``template`` index, ``label``, ``score`` and the zero-based ``word``
    position of its first key phrase. Matches are sorted by ``word``, then ``template``.
    Null and empty texts have no matches, and long texts are not truncated. Rows with duplicate or null
    ids are scanned normally, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", map_texts("text", index.scan, _SCAN_TYPE).alias("scan")
    ).select("doc_id", "scan.*")


def _hash_template_words(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), ALPHANUMERIC).values


def _find_phrase_span(phrase: str, word_hashes: np.ndarray) -> slice:
    phrase_hashes = _hash_template_words(phrase)
    for start in range(len(word_hashes) if len(phrase_hashes) else 0):
        if np.array_equal(
            word_hashes[start : start + len(phrase_hashes)], phrase_hashes
        ):
            return slice(start, start + len(phrase_hashes))
    raise ValueError(
        f"The key phrase {phrase!r} has no words or is not part of its template."
    )
