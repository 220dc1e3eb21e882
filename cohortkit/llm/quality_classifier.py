"""Document quality classifier using multiple-instance learning, with each document as a bag of passages.

Labels are only available at document level. Passages are encoded and pooled with gated attention, and the pooled
encoding is scored. Passage position doesn't affect the score, and the attention weights show why a text was rejected.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.attention import GatedAttention
from cohortkit.llm.batches import apply_text_udf
from cohortkit.llm.corpus import labelled_sample
from cohortkit.llm.words import Words, counts_to_offsets, hash_ngrams, run_start_mask
from cohortkit.runtime import materialize

# Byte frequencies are counted per group, with one extra group for all unlisted bytes.
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_GROUP_OF_BYTE = bytes(
    next(
        (idx for idx, group in enumerate(_BYTE_GROUPS) if chr(byte) in group),
        len(_BYTE_GROUPS),
    )
    for byte in range(256)
)
_WORD_LENGTHS = 12
_WORD_BUCKETS = 32
_REPEAT_WORDS = (1, 2, 4)
_NUM_FEATURES = (
    len(_BYTE_GROUPS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + len(_REPEAT_WORDS) + 1
)
# Prevents standardisation from amplifying features with near-zero variance in the training set.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A trained network, with the passage length and feature scaling used during training."""

    network: GatedAttention
    passage_words: int
    centre: np.ndarray
    spread: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's text is high quality. Every row is scored, regardless of its ID.

        Null and blank texts are treated as a single empty passage, so they all get the same score.
        """
        return docs.withColumn(output_col, apply_text_udf(self.probabilities, "double"))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.where(apply_text_udf(self.probabilities, "double") >= threshold)

    def explain(self, docs: DataFrame, output_col: str = "attention") -> DataFrame:
        """Add the attention weight of each passage, in document order."""
        return docs.withColumn(
            output_col, apply_text_udf(self.attention, "array<double>")
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the quality score of each UTF-8 text."""
        return self.network.forward(*self._bags(texts)).probability

    def attention(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the passage attention weights for each text."""
        features, bag_sizes = self._bags(texts)
        return np.split(
            self.network.forward(features, bag_sizes).attention,
            counts_to_offsets(bag_sizes)[1:-1],
        )

    def _bags(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        features, bag_sizes = extract_passage_features(texts, self.passage_words)
        return (features - self.centre) / self.spread, bag_sizes


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    passage_words: int = 64,
    max_examples: int = 8_000,
    max_passages: int = 100_000,
    steps: int = 600,
) -> QualityModel:
    """Train on a :func:`labelled_sample` of at most ``max_examples`` whole documents and ``max_passages`` passages.

    Features are extracted on the executors, and only this bounded feature set is collected to the driver for training.
    With no training examples, the model scores every text 0.5.
    """

    def extract_flat_features(texts: list[bytes]) -> list[np.ndarray]:
        features, bag_sizes = extract_passage_features(texts, passage_words)
        return np.split(
            features.ravel(), counts_to_offsets(bag_sizes)[1:-1] * _NUM_FEATURES
        )

    sample_df = labelled_sample(docs, labels, label, max_examples)
    bags_df = materialize(
        sample_df.select(
            "doc_id",
            "label",
            apply_text_udf(extract_flat_features, "array<float>").alias("bag"),
        )
    )
    running_total = F.sum("passages").over(
        Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    counts_df = bags_df.select(
        "doc_id", (F.size("bag") / _NUM_FEATURES).alias("passages")
    ).where(F.col("passages") <= max_passages)
    selected_df = counts_df.withColumn("so_far", running_total).where(
        F.col("so_far") <= max_passages
    )
    table = (
        bags_df.join(F.broadcast(selected_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )

    network = GatedAttention.untrained(_NUM_FEATURES)
    if not table.num_rows:
        return QualityModel(
            network, passage_words, np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES)
        )
    features = pc.list_flatten(table["bag"]).to_numpy().reshape(-1, _NUM_FEATURES)
    bag_sizes = pc.list_value_length(table["bag"]).to_numpy() // _NUM_FEATURES
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    network.train(
        (features - mean) / scale, bag_sizes, table["label"].to_numpy(), steps
    )
    return QualityModel(network, passage_words, mean, scale)


def extract_passage_features(
    texts: Sequence[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are relative frequencies of
    byte groups, word lengths, hashed words and n-grams repeated within the passage, plus the relative passage length.
    Byte frequencies are square-root transformed because even a few unusual bytes are informative.
    """
    words = Words(texts)
    bag_sizes = np.maximum(-(-words.counts // passage_words), 1)
    passage_offsets = counts_to_offsets(bag_sizes)
    doc_indices = np.repeat(np.arange(len(texts)), bag_sizes)
    num_passages = len(doc_indices)
    indices_in_doc = np.arange(num_passages) - passage_offsets[doc_indices]
    word_offsets = (
        words.bounds[doc_indices]
        + indices_in_doc * words.counts[doc_indices] // bag_sizes[doc_indices]
    )
    word_counts = np.diff(word_offsets, append=len(words.starts))
    byte_offsets = words.text_starts[doc_indices]
    byte_offsets[indices_in_doc > 0] = words.starts[word_offsets[indices_in_doc > 0]]
    byte_counts = np.diff(byte_offsets, append=words.text_starts[-1])

    def bin_frequencies(
        bin_ids: np.ndarray, num_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        indices = np.repeat(np.arange(num_passages) * num_bins, totals) + bin_ids
        return (
            np.bincount(indices, minlength=num_passages * num_bins).reshape(
                num_passages, num_bins
            )
            / np.maximum(totals, 1)[:, None]
        )

    hashes = words.hashes()
    word_to_passage = np.repeat(np.arange(num_passages), word_counts)
    passage_mask = 2 ** num_passages.bit_length() - 1

    def repetition_ratio(ngram_size: int) -> np.ndarray:
        ngram_hashes, positions = hash_ngrams(
            hashes, word_to_passage, range(ngram_size)
        )
        keys = np.sort(ngram_hashes & ~passage_mask | word_to_passage[positions])
        return np.bincount(
            keys[~run_start_mask(keys)] & passage_mask, minlength=num_passages
        ) / np.maximum(word_counts, 1)

    byte_groups = np.frombuffer(words.raw.translate(_GROUP_OF_BYTE), np.uint8)[
        1 : words.text_starts[-1]
    ]
    features = [
        np.sqrt(bin_frequencies(byte_groups, len(_BYTE_GROUPS) + 1, byte_counts)),
        bin_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            word_counts,
        ),
        bin_frequencies(hashes & (_WORD_BUCKETS - 1), _WORD_BUCKETS, word_counts),
        *map(repetition_ratio, _REPEAT_WORDS),
        word_counts / passage_words,
    ]
    return (
        np.column_stack(features).astype(np.float32) * (word_counts > 0)[:, None],
        bag_sizes,
    )
