"""SimHash fingerprints of sliding windows, and an index that finds every fingerprint within a Hamming radius."""

from __future__ import annotations

import numpy as np

from cohortkit.llm.batches import chunk_slices
from cohortkit.llm.words import counts_to_offsets, distinct, concat_ranges

# Votes use 16-bit counters, so the weights in a window must sum to less than 2 ** 16.
MAX_WEIGHT = 15
MAX_WINDOW = 4096

_BLOCKS = 4
_BLOCK_VALUES = np.arange(2**16, dtype=np.uint16)
_PAIR_BATCH_SIZE = 2**19


class SlidingSimHash:
    """Prefix sums of weighted word hash bits, giving any window's SimHash (Charikar, 2002) in constant time."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        votes = np.zeros((len(hashes) + 1, 64), np.uint16)
        np.multiply(
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
            weights[:, None],
            out=votes[1:],
        )
        # Sum four counters at a time as one uint64. Their carries cancel when two prefix sums are subtracted.
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = counts_to_offsets(weights)

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the 64-bit SimHash of the ``size`` words at each start, setting bits with over half the weight."""
        votes = (
            self._votes.take(starts + size, axis=0) - self._votes.take(starts, axis=0)
        ).view(np.uint16)
        half_weight = (
            (self._weights[starts + size] - self._weights[starts]) // 2
        ).astype(np.uint16)
        return np.packbits(votes > half_weight[:, None]).view(np.uint64)


class HammingIndex:
    """Hamming radius search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in one of their four 16-bit blocks. Each
    fingerprint is indexed under every value within that distance of each block, so there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self._tables = []
        flip_masks = _bit_flip_masks(radius)
        for block in _blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(bucket_keys, minlength=len(_BLOCK_VALUES)).astype(
                np.int32
            )
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            self._tables.append(
                (counts_to_offsets(counts).astype(np.int32), counts, entries)
            )

    @staticmethod
    def bytes_per_fingerprint(radius: int) -> int:
        """Return the memory used per indexed fingerprint, in bytes."""
        return 8 + 4 * _BLOCKS * len(_bit_flip_masks(radius))

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs with a Hamming distance of at most ``radius``."""
        pairs = [np.zeros(0, np.int64)]
        for block, (starts, counts, entries) in zip(_blocks(queries), self._tables):
            candidate_counts = counts.take(block)
            for batch in chunk_slices(candidate_counts, _PAIR_BATCH_SIZE):
                query_ids = np.arange(batch.start, batch.stop).repeat(
                    candidate_counts[batch]
                )
                entry_ids = entries.take(
                    concat_ranges(starts.take(block[batch]), candidate_counts[batch])
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_ids) ^ self.fingerprints.take(entry_ids)
                    )
                    <= self.radius
                )
                pairs.append(
                    query_ids[is_match] * len(self.fingerprints) + entry_ids[is_match]
                )
        return np.divmod(distinct(np.concatenate(pairs)), len(self.fingerprints))


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _bit_flip_masks(radius: int) -> np.ndarray:
    return _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
