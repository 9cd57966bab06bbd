"""Score toxicity with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams. A misspelt or inflected insult
shares most n-grams with the form seen in training, so it gets a similar embedding.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from panelcast.llm.arrays import Ragged, hash_subwords
from panelcast.llm.batches import count_buckets_by_group, map_texts, to_struct_array
from panelcast.llm.frames import labelled_sample
from panelcast.sources.scratch import materialize

SUBWORD_LENGTHS = (3, 4, 5, 6, 7, 8)
BUCKET_BITS = 21
# Standard errors subtracted from a subword's absolute log rate ratio to allow for sampling noise.
STANDARD_ERRORS = 2.0
# Repeats within a text carry signal, but are capped so that one text cannot make a subword look frequent.
MAX_COUNT_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. ``max_examples`` caps the size of the labelled sample.

    The ``max_subwords`` most discriminative n-grams are embedded. ``None`` removes the cap, which slows training.
    """

    max_examples: int = 12_000
    max_subwords: int | None = 16_384
    dimensions: int = 16
    steps: int = 300
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class Bags:
    """Sparse bags of subwords: each text's vocabulary indices and their frequency relative to all its subwords."""

    entries: Ragged
    shares: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean vector of each text. Out-of-vocabulary subwords count as zero vectors."""
        return np.column_stack(
            [
                self.entries.sums(column[self.entries.values] * self.shares)
                for column in vectors.T
            ]
        )

    def to_arrow(self) -> pa.StructArray:
        return to_struct_array(
            entries=self.entries.to_arrow(),
            shares=Ragged(self.shares, self.entries.offsets).to_arrow(),
        )


@dataclass(frozen=True)
class Vocabulary:
    """The subword hash buckets that have an embedding, and a score of how discriminative each one is."""

    buckets: np.ndarray
    salience: np.ndarray

    @cached_property
    def _entry_of_bucket(self) -> np.ndarray:
        vocab_ids = np.full(1 << BUCKET_BITS, -1, np.int32)
        vocab_ids[self.buckets] = np.arange(len(self.buckets))
        return vocab_ids

    def bags(self, texts: pa.Array) -> Bags:
        vocab_size = max(len(self.buckets), 1)
        totals, flat_indices = np.zeros(len(texts)), []
        for ngrams in hash_subwords(texts, SUBWORD_LENGTHS, BUCKET_BITS):
            vocab_ids = self._entry_of_bucket.take(ngrams.values)
            in_vocab = Ragged(vocab_ids, ngrams.offsets).where(vocab_ids >= 0)
            flat_indices.append(in_vocab.owners * vocab_size + in_vocab.values)
            totals += ngrams.counts
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, vocab_ids = np.divmod(unique_indices, vocab_size)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return Bags(
            Ragged(vocab_ids.astype(np.int32), offsets),
            (counts / totals[rows]).astype(np.float32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        # Averaging commutes with the linear layer, so the embeddings are projected first.
        logits = (
            self.vocabulary.bags(texts).average(self.embeddings @ self.output)
            + self.bias
        )
        return pa.array(_softmax(logits)[:, 1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a classifier on the documents in ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 otherwise).

    Executors count subwords and build the bags; only the bags of the bounded sample are collected.
    Null labels are ignored. If either class is missing, the model predicts a constant score: the
    smoothed fraction of toxic labels, which is 1/3 when there are no labels.
    """
    sample = materialize(labelled_sample(docs, labels, settings.max_examples))
    class_sizes = np.array(
        sample.agg(*[count_if(col("label") == label) for label in (0, 1)]).first()
    )
    bucket_counts = count_buckets_by_group(
        sample, col("label"), (2, 1 << BUCKET_BITS), _capped_subword_hashes
    )
    vocabulary = _select_discriminative_subwords(
        bucket_counts, class_sizes, settings.max_subwords
    )
    if not len(vocabulary.buckets):
        return ToxicityModel(
            vocabulary, np.zeros((0, 1)), np.zeros((1, 2)), np.log(class_sizes + [2, 1])
        )

    bag = map_texts(
        "text",
        lambda texts: vocabulary.bags(texts).to_arrow(),
        "entries array<int>, shares array<float>",
    )
    examples = (
        sample.select("doc_id", "label", bag.alias("bag"))
        .select("doc_id", "label", "bag.*")
        .toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    bags = Bags(
        Ragged.from_arrow(examples["entries"]),
        Ragged.from_arrow(examples["shares"]).values,
    )
    return _train(vocabulary, bags, examples["label"].to_numpy(), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for every row without a shuffle.

    The score depends only on the text. Text that is null, empty or has no letters scores the same as text
    with no in-vocabulary subwords, and long text is never truncated. Duplicate rows and rows with a null
    id are scored as usual, other columns are ignored, and empty input yields empty output.
    """
    return docs.select(
        "doc_id", map_texts("text", model.score, "double").alias("score")
    )


def _capped_subword_hashes(texts: pa.Array) -> np.ndarray:
    ngrams_by_length = hash_subwords(texts, SUBWORD_LENGTHS, BUCKET_BITS)
    return np.concatenate(
        [ngrams.distinct(MAX_COUNT_PER_TEXT).values for ngrams in ngrams_by_length]
    )


def _select_discriminative_subwords(
    bucket_counts: np.ndarray, class_sizes: np.ndarray, limit: int | None
) -> Vocabulary:
    """Select the subwords whose rates differ most between the classes, allowing for sampling noise.

    Insults make up only 1-2% of a toxic text. Embedding all the other subwords would let the
    model overfit the training examples.
    """
    observed = np.flatnonzero(bucket_counts.sum(axis=0) * class_sizes.min())
    sizes = np.maximum(class_sizes, 1)[:, None]
    smoothed_counts = bucket_counts[:, observed] + sizes / sizes.sum()
    clean_rate, toxic_rate = smoothed_counts / sizes
    salience = np.abs(np.log(toxic_rate / clean_rate)) - STANDARD_ERRORS * np.sqrt(
        (1 / smoothed_counts).sum(axis=0)
    )
    top_indices = np.argsort(-salience, kind="stable")[:limit]
    top_indices = top_indices[salience[top_indices] > 0]
    return Vocabulary(observed[top_indices], salience[top_indices])


def _train(
    vocabulary: Vocabulary, bags: Bags, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Jointly train the embeddings, output layer and bias with full-batch Adam on the cross-entropy loss."""
    rng = np.random.default_rng(settings.seed)
    vocab_size = len(vocabulary.buckets)
    # Scale embeddings by squared salience, normalised so that a typical text's mean scale is near 1.
    scales = vocabulary.salience[:, None] ** 2
    scales = scales / bags.average(scales).mean()
    embeddings = rng.normal(0, 0.01, (vocab_size, settings.dimensions))
    output_weights = rng.normal(0, 0.1, (settings.dimensions, 2))
    bias = np.zeros(2)
    parameters = (embeddings, output_weights, bias)
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = np.zeros(len(parameters))
    targets = np.eye(2)[labels]
    row_indices = bags.entries.owners

    for step in range(1, settings.steps + 1):
        errors = (
            _softmax(bags.average(scales * embeddings @ output_weights) + bias)
            - targets
        ) / len(labels)
        subword_grads = scales * np.column_stack(
            [
                np.bincount(
                    bags.entries.values, error[row_indices] * bags.shares, vocab_size
                )
                for error in errors.T
            ]
        )
        gradients = (
            subword_grads @ output_weights.T + settings.weight_decay * embeddings,
            embeddings.T @ subword_grads + settings.weight_decay * output_weights,
            errors.sum(axis=0),
        )
        for index, gradient in enumerate(gradients):
            first_moments[index] += 0.1 * (gradient - first_moments[index])
            second_moments[index] += 0.01 * (
                np.mean(gradient**2) - second_moments[index]
            )
            step_size = settings.learning_rate / (
                np.sqrt(second_moments[index] / (1 - 0.99**step)) + 1e-12
            )
            parameters[index][...] -= step_size * first_moments[index] / (1 - 0.9**step)
    return ToxicityModel(vocabulary, scales * embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
