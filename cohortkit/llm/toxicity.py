"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Per-coordinate learning rates suit features whose frequencies differ by orders of magnitude, and L1 regularisation keeps
nearly all weights at exactly zero (McMahan et al., "Ad click prediction: a view from the trenches", 2013). The non-zero
weights are sent to every task, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import apply_text_udf
from cohortkit.llm.corpus import labelled_sample
from cohortkit.llm.descent import Ftrl, sigmoid
from cohortkit.llm.words import Vocabulary, Words, distinct, hash_ngrams
from cohortkit.runtime import materialize

# Word offsets of the features: unigrams, bigrams, and skip-grams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
FEATURE_BITS = 40
SHARD_TEXT_BYTES = 10 * 2**20
MIN_DOCUMENTS = 2
PRIOR_DOCUMENTS = 10

_FEATURE_MASK = 2**FEATURE_BITS - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores only the features with non-zero weights, plus the intercept."""

    features: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability that each row's text is toxic. Every row is scored, regardless of its id.

        Features are binary, so surrounding toxic content with clean text does not dilute the score. Null or empty
        text has no features and is scored from the intercept alone.
        """
        return docs.withColumn(name, apply_text_udf(self.probabilities, "double"))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        features, text_indices = _features(texts)
        positions, vocab_indices = self.features.find(features)
        packed_pairs = distinct(text_indices[positions] << FEATURE_BITS | vocab_indices)
        margins = np.bincount(
            packed_pairs >> FEATURE_BITS,
            self.weights[packed_pairs & _FEATURE_MASK],
            len(texts),
        )
        return sigmoid(self.intercept + margins)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 40_000,
    max_weights: int = 2**18,
    optimiser: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on a :func:`labelled_sample` of at most ``max_examples`` documents, deduplicated by text and label.

    A feature must occur in at least :data:`MIN_DOCUMENTS` sampled documents. Executors convert each text to vocabulary
    indices, which a single optimiser streams one shard at a time, ordered by id hash. Sharding therefore bounds memory
    without affecting the model, which keeps the ``max_weights`` weights of largest magnitude. With no training
    examples, every score is 0.5.
    """
    grouped = labelled_sample(docs, labels, label, max_examples).groupBy(
        "text", "label"
    )
    sample_df = materialize(grouped.agg(F.min("doc_id").alias("doc_id")))
    num_shards = math.ceil(
        ((sample_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) + 1)
        / SHARD_TEXT_BYTES
    )
    vocabulary, feature_values = _log_count_ratios(sample_df)
    vocab_indices = apply_text_udf(
        partial(_feature_indices, vocabulary), "binary"
    ).alias("places")
    train_df = materialize(
        sample_df.select(
            F.xxhash64("doc_id").alias("draw"), "doc_id", "label", vocab_indices
        )
    )
    train_df = train_df.repartitionByRange(num_shards, "draw").sortWithinPartitions(
        "draw", "doc_id"
    )
    train_df = materialize(train_df.select("places", "label"))

    def iter_examples() -> Iterator[tuple[np.ndarray, int]]:
        return (
            (np.frombuffer(row.places, "<i4"), row.label)
            for row in train_df.toLocalIterator(prefetchPartitions=True)
        )

    weights, intercept = optimiser.fit_stream(iter_examples, feature_values)
    weights = weights * feature_values
    top_indices = np.sort(
        np.argsort(-np.abs(weights), kind="stable")[
            : min(max_weights, np.count_nonzero(weights))
        ]
    )
    return ToxicityModel(
        Vocabulary(vocabulary.keys[top_indices]), weights[top_indices], intercept
    )


def _features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hash and text index of every feature occurrence."""
    words = Words.folded(texts)
    hashes = words.hashes()
    features, positions = map(
        np.concatenate,
        zip(*(hash_ngrams(hashes, words.owners, offsets) for offsets in NGRAM_OFFSETS)),
    )
    return features & _FEATURE_MASK, words.owners[positions]


def _feature_sets(texts: Sequence[bytes]) -> list[np.ndarray]:
    features, text_indices = _features(texts)
    packed_pairs = distinct(text_indices << FEATURE_BITS | features)
    return np.split(
        packed_pairs & _FEATURE_MASK,
        np.searchsorted(packed_pairs >> FEATURE_BITS, np.arange(1, len(texts))),
    )


def _feature_indices(vocabulary: Vocabulary, texts: Sequence[bytes]) -> list[bytes]:
    """Return the vocabulary indices of each text's features, packed as 32-bit integers."""
    return [
        vocabulary.find(features)[1].astype("<i4").tobytes()
        for features in _feature_sets(texts)
    ]


def _log_count_ratios(sample_df: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """Return the features with a positive toxic-to-clean log-count ratio, and those ratios (Wang and Manning, 2012).

    Ratios are reduced by one standard error and dropped unless positive, so benign words cannot offset toxic ones.
    """
    feature_sets_df = sample_df.select(
        "label", apply_text_udf(_feature_sets, "array<bigint>").alias("features")
    )
    exploded_df = feature_sets_df.select(
        "label", F.explode("features").alias("feature")
    )
    counts_df = exploded_df.groupBy("feature").agg(
        F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")
    )
    counts_df = materialize(
        counts_df.where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS)
    )
    totals = [
        (total or 0) + 1
        for total in counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    ]
    clean_prior, toxic_prior = (total / sum(totals) for total in totals)
    clean = F.col("clean") + PRIOR_DOCUMENTS * clean_prior
    toxic = F.col("toxic") + PRIOR_DOCUMENTS * toxic_prior
    log_ratio = (
        F.log(toxic / toxic_prior)
        - F.log(clean / clean_prior)
        - F.sqrt(1 / clean + 1 / toxic)
    )
    table = (
        counts_df.select("feature", log_ratio.alias("value"))
        .where("value > 0")
        .toArrow()
        .sort_by("feature")
    )
    return Vocabulary(table["feature"].to_numpy()), table["value"].to_numpy()
