"""Licence notice detection using a paragraph classifier, with predictions confirmed by template matching.

A multinomial logistic regression over sparse word n-grams assigns each paragraph (line of text) to a licence family or
to the *unknown* class, which covers ordinary prose and licences of other families. It is trained on augmented templates
and background paragraphs from the corpus, and its probabilities are calibrated on a held-out set.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import apply_text_udf
from cohortkit.llm.corpus import (
    hash_sample,
    unnest_columns,
    nest_columns,
    text_or_empty,
)
from cohortkit.llm.descent import Adam
from cohortkit.llm.licence_templates import OTHER_TEMPLATES, TEMPLATES
from cohortkit.llm.words import Vocabulary, Words, distinct, hash_ngrams, find_runs

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.85
EXAMPLES_PER_FAMILY = 300
MAX_BACKGROUND_CHARS = 2_000

_NOTICES_SCHEMA = "array<struct<paragraph int, family string, probability double, similarity double, confirmed boolean>>"
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2))
# Boilerplate that can surround a notice of any family.
_CONTEXT_PHRASES = (
    "This work is",
    "This program is",
    "Copyright 2020 the authors.",
    "version 2",
    "version 3",
    "4.0",
    "3.0",
)


class Templates:
    """Licence templates for each family, stored as sets of word bigrams."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.families = list(templates)
        self._pairs = [
            _bigram_sets([text.encode() for text in texts])
            for texts in templates.values()
        ]

    def similarity(self, bigrams: set[int], family: int) -> float:
        """Return the fraction of template bigrams contained in ``bigrams``, for the family's best-matching template."""
        return max(
            (
                len(bigrams & template) / len(template)
                for template in self._pairs[family]
                if template
            ),
            default=0.0,
        )


@dataclass(frozen=True)
class LicenceModel:
    """Linear licence classifier with one weight per n-gram and class. The last class is ``unknown``."""

    templates: Templates
    ngrams: Vocabulary
    weights: np.ndarray
    bias: np.ndarray

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add each row's detected ``notices``, its confirmed ``families`` sorted by name, and its ``licence``.

        A notice is a paragraph (zero-indexed) with a probability above 0.5 for one family. It is confirmed if its
        template similarity is at least :data:`MIN_SIMILARITY`. Adjacent notices of the same family are matched together
        to handle line wrapping. ``licence`` is the family of the most probable confirmed notice (ties go to the last
        name in sort order), or ``unknown`` if none is confirmed. It is null when there are no notices, including for
        null and empty texts. Document IDs are not used.
        """
        nested_df = nest_columns(
            docs, notices=apply_text_udf(self.notices, _NOTICES_SCHEMA)
        )
        confirmed = F.filter("notices", lambda notice: notice.confirmed)
        top_family = F.array_max(
            F.transform(confirmed, lambda notice: notice.dropFields("paragraph"))
        ).family
        return unnest_columns(
            nested_df,
            licence=F.when(
                F.size("notices") > 0, F.coalesce(top_family, F.lit(UNKNOWN))
            ),
            families=F.sort_array(F.array_distinct(confirmed.family)),
            notices=F.col("notices"),
        )

    def probabilities(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        """Return the calibrated class probabilities for each paragraph."""
        return _softmax(_logits(paragraphs, self.ngrams, self.weights) + self.bias)

    def notices(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return the licence notices detected in each UTF-8 text."""
        doc_indices = np.repeat(
            np.arange(len(texts)), [text.count(b"\n") + 1 for text in texts]
        )
        paragraphs = b"\n".join(texts).split(b"\n")
        probabilities = self.probabilities(paragraphs)
        indices, families = np.nonzero(probabilities[:, :-1] > 0.5)
        run_starts, run_lengths = find_runs(
            doc_indices[indices], families, indices - np.arange(len(indices))
        )
        spans = [
            range(start, start + length)
            for start, length in zip(indices[run_starts], run_lengths)
        ]
        span_bigrams = _bigram_sets(
            [b" ".join(paragraphs[span.start : span.stop]) for span in spans]
        )
        results = [[] for _ in texts]
        for span, family, bigrams in zip(spans, families[run_starts], span_bigrams):
            doc_idx = doc_indices[span.start]
            name = self.templates.families[family]
            similarity, start = self.templates.similarity(bigrams, family), int(
                np.searchsorted(doc_indices, doc_idx)
            )
            for idx in span:
                probability = float(probabilities[idx, family])
                results[doc_idx].append(
                    (
                        idx - start,
                        name,
                        probability,
                        similarity,
                        similarity >= MIN_SIMILARITY,
                    )
                )
        return results


def fit_licences(
    docs: DataFrame,
    *,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = 2_000,
    seed: int = 0,
) -> LicenceModel:
    """Train a classifier on each family's ``templates`` and up to ``max_background`` distinct paragraphs of ``docs``.

    Background paragraphs are sampled by hash from those of at most :data:`MAX_BACKGROUND_CHARS` characters. Any that
    resemble a template are dropped, and the rest are labelled unknown. An empty corpus still produces a usable model.
    """
    matcher = Templates(templates)
    background = _sample_background(docs, matcher, max_background)
    rng = random.Random(seed)
    examples = list(
        _generate_examples([*templates.values(), OTHER_TEMPLATES], background, rng)
    )
    rng.shuffle(examples)
    texts = [text.encode() for text, _ in examples]
    labels = np.array([label for _, label in examples])
    template_texts = [
        text.encode()
        for texts in (*templates.values(), OTHER_TEMPLATES)
        for text in texts
    ]
    vocabulary = Vocabulary(distinct(_ngrams(template_texts)[0]))

    num_held_out = len(texts) // 5
    weights, bias = _train(
        texts[num_held_out:],
        labels[num_held_out:],
        vocabulary,
        len(templates) + 1,
        seed,
    )
    scale, unknown_shift = _calibrate(
        _logits(texts[:num_held_out], vocabulary, weights) + bias, labels[:num_held_out]
    )
    bias = scale * bias
    bias[-1] += unknown_shift
    return LicenceModel(matcher, vocabulary, scale * weights, bias)


def _sample_background(docs: DataFrame, matcher: Templates, limit: int) -> list[str]:
    """Return the minimum-hash paragraph of each sampled text, excluding paragraphs that resemble a template."""
    eligible = F.filter(
        F.split("text", "\n"),
        lambda line: F.length(line).between(1, MAX_BACKGROUND_CHARS),
    )
    hashed = F.transform(
        eligible, lambda line: F.struct(F.xxhash64(line), line.alias("text"))
    )
    sample_df = hash_sample(
        docs.select(text_or_empty().alias("text")), "text", limit
    ).select(F.array_min(hashed).text)
    paragraphs = sorted(
        {paragraph for (paragraph,) in sample_df.collect() if paragraph}
    )
    families = range(len(matcher.families))
    return [
        paragraph
        for paragraph, bigrams in zip(
            paragraphs, _bigram_sets([text.encode() for text in paragraphs])
        )
        if all(matcher.similarity(bigrams, family) < 0.5 for family in families)
    ]


def _generate_examples(
    class_templates: Sequence[Sequence[str]],
    background: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[str, int]]:
    """Yield (paragraph, label) pairs: templates augmented with random cropping and context, then negative examples."""

    def sample_context() -> str:
        return rng.choice(
            ["", rng.choice(_CONTEXT_PHRASES), rng.choice(background or [""])]
        )

    for label, texts in enumerate(class_templates):
        for _ in range(EXAMPLES_PER_FAMILY):
            words = rng.choice(texts).split()
            if len(words) > 16 and rng.random() < 0.5:
                start = rng.randrange(len(words) - 8)
                words = words[start : start + rng.randint(8, 16)]
            yield " ".join([sample_context(), *words, sample_context()]), label
    unknown_label = len(class_templates) - 1
    yield from ((paragraph, unknown_label) for paragraph in background)
    # Add random sequences of licence words as negatives, since the words only indicate a licence in the right order.
    vocabulary = sorted(
        {word for texts in class_templates for text in texts for word in text.split()}
    )
    for _ in range(4 * EXAMPLES_PER_FAMILY):
        yield " ".join(
            rng.choices(vocabulary, k=rng.choice([1, 2, 5, 20, 60]))
        ), unknown_label


def _train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    vocabulary: Vocabulary,
    num_classes: int,
    seed: int,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    feature_matrix = np.zeros((len(texts), len(vocabulary.keys)), np.bool_)
    feature_matrix[_sparse_features(texts, vocabulary)] = True
    weights = np.zeros((len(vocabulary.keys), num_classes), np.float32)
    bias = np.zeros(num_classes, np.float32)
    optimiser = Adam({"weights": weights, "bias": bias}, rate=0.05, decay=0.01)
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        batch = rng.integers(len(texts), size=128)
        features = feature_matrix[batch].astype(np.float32)
        error = _softmax(features @ weights + bias)
        error[np.arange(len(batch)), labels[batch]] -= 1
        optimiser.step(
            {"weights": features.T @ error / len(batch), "bias": error.mean(axis=0)}
        )
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search for the logit scale and unknown-class shift that minimise log loss (Guo et al., 2017).

    Targets are smoothed as in Platt scaling to prevent overconfidence when every example is classified correctly.
    """
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    unknown_mask = np.arange(num_classes) == num_classes - 1

    def log_loss(params: tuple[float, float]) -> float:
        return -(
            targets
            * np.log(_softmax(params[0] * logits + params[1] * unknown_mask) + 1e-300)
        ).sum()

    grid = (
        (scale, shift)
        for scale in np.geomspace(0.25, 4, 13).tolist()
        for shift in np.arange(-3, 3.1, 0.5)
    )
    return min(grid, key=log_loss)


def _ngrams(paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words.folded(paragraphs)
    hashes = words.hashes()
    features, positions = map(
        np.concatenate,
        zip(
            *(hash_ngrams(hashes, words.owners, offsets) for offsets in _NGRAM_OFFSETS)
        ),
    )
    return features, words.owners[positions]


def _sparse_features(
    paragraphs: Sequence[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as (paragraph indices, vocabulary indices), sorted by paragraph."""
    features, row_indices = _ngrams(paragraphs)
    positions, col_indices = vocabulary.find(features)
    return np.divmod(
        distinct(row_indices[positions] * len(vocabulary.keys) + col_indices),
        len(vocabulary.keys),
    )


def _logits(
    paragraphs: Sequence[bytes], vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    row_indices, col_indices = _sparse_features(paragraphs, vocabulary)
    row_starts, _ = find_runs(row_indices)
    logits = np.zeros((len(paragraphs), weights.shape[1]))
    logits[row_indices[row_starts]] = np.add.reduceat(weights[col_indices], row_starts)
    return logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _bigram_sets(texts: Sequence[bytes]) -> list[set[int]]:
    words = Words.folded(texts)
    bigrams, positions = hash_ngrams(words.hashes(), words.owners, (0, 1))
    offsets = np.searchsorted(positions, words.bounds).tolist()
    return [
        set(bigrams[start:stop].tolist()) for start, stop in zip(offsets, offsets[1:])
    ]
