"""Word shingle sets stored as sorted arrays, with bitmap signatures that bound their overlap."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from cohortkit.llm.words import Words, counts_to_offsets, distinct, hash_ngrams


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after lowercasing ASCII letters.

    A text shorter than ``shingle_words`` yields one shingle of all its words. A text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    hashes = words.hashes()
    sets = [hashes[:0]] * len(texts)
    widths = np.minimum(words.counts, shingle_words)
    for width in set(widths.tolist()) - {0}:
        word_mask = np.repeat(widths == width, words.counts)
        shingles, _ = hash_ngrams(
            hashes[word_mask], words.owners[word_mask], range(width)
        )
        rows = np.flatnonzero(widths == width)
        offsets = counts_to_offsets(words.counts[rows] - width + 1).tolist()
        for row, start, stop in zip(rows.tolist(), offsets, offsets[1:]):
            sets[row] = distinct(shingles[start:stop])
    return sets


def digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle set. Equal sets have equal digests."""
    return hashlib.sha256(shingles.tobytes()).digest()[:16]


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, at least as wide as the largest set, by toggling one bit per shingle.

    Shared shingles cancel out, so the Hamming distance of two bitmaps is at most the size of the symmetric difference
    (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins", 2020).
    """
    sizes = [len(shingles) for shingles in sets]
    width = max(64, 2 ** max(sizes).bit_length())
    bit_indices = np.repeat(np.arange(len(sets)) * width, sizes) + (
        np.concatenate(sets) & (width - 1)
    )
    parity = (np.bincount(bit_indices, minlength=len(sets) * width) & 1).astype(
        np.bool_
    )
    return np.packbits(parity).view(np.uint64).reshape(len(sets), -1)


def hamming_distances(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance to each of ``others``, a lower bound on the sets' symmetric difference size."""
    return np.bitwise_count(others ^ signature).sum(axis=1, dtype=np.int64)


def consensus_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(
        np.concatenate([np.zeros(0, np.int64), *sets]), return_counts=True
    )
    return shingles[2 * counts > len(sets)]


def in_clique(
    centre: np.ndarray, sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Flag the sets close enough to ``centre`` to guarantee a pairwise Jaccard similarity of at least ``threshold``.

    The intersection of two sets is at least the centre minus their missing shingles, and their union is at most the
    centre plus their extra shingles. They therefore match if neither uses more than half the slack the threshold allows.
    """
    overlap = intersection_sizes(centre, sets)
    num_missing = len(centre) - overlap
    num_extra = [len(shingles) for shingles in sets] - overlap
    slack = (threshold.denominator - threshold.numerator) * len(centre)
    return (
        2 * (num_missing * threshold.denominator + num_extra * threshold.numerator)
        <= slack
    )


def consensus_diffs(sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the sorted symmetric difference between each set and the consensus shingles.

    Two diffs have the same symmetric difference as their sets, and are much cheaper to intersect for near-duplicates.
    """
    consensus = consensus_shingles(sets)
    return [np.setxor1d(shingles, consensus, assume_unique=True) for shingles in sets]


def intersection_sizes(
    shingles: np.ndarray, others: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the exact intersection size of the sorted set ``shingles`` with each of ``others``."""
    if not len(shingles):
        return np.zeros(len(others), np.int64)
    other_shingles = np.concatenate(others)
    is_shared = (
        shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
        == other_shingles
    )
    return np.diff(
        counts_to_offsets(is_shared)[
            counts_to_offsets([len(other) for other in others])
        ]
    )
