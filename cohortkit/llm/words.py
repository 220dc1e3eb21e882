"""Vectorised tokenisation and word hashing with NumPy. Tasks process a few megabytes of text per batch."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Sequence

import numpy as np

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Non-ASCII Unicode punctuation blocks: Latin-1, general and CJK.
_UNICODE_PUNCTUATION = re.compile("[ -¿ -⁯　-〿]")
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_LONG_WORD_BYTES = 32
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class Words:
    """A batch of UTF-8 texts tokenised on ASCII whitespace, with words in input order.

    Word ``i`` is ``raw[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` spans word indices
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive) and begins at byte offset ``text_starts[t]``.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = _IS_WORD_BYTE):
        self.raw = b"\n".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self.raw.translate(word_byte_table), np.bool_)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    @classmethod
    def folded(cls, texts: Sequence[bytes]) -> Words:
        """Split into alphanumeric tokens after Unicode normalisation and case folding, preserving line breaks."""
        return cls([_normalize_text(text) for text in texts], _IS_TERM_BYTE)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        int64_view = np.ndarray(len(self.raw) - 7, "<i8", self.raw, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            (int64_view[self.starts] & _PREFIX_MASKS.take(lengths, mode="clip"))
            + lengths * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            block = int64_view[self.starts[pending] + offset] & _PREFIX_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix(hashes[pending] + block)
            pending = pending[remaining_bytes > 8]
        digests = (
            hashlib.blake2b(word, digest_size=8).digest()
            for word in self.spans(pending, pending + 1)
        )
        hashes[pending] = np.frombuffer(b"".join(digests), "<i8")
        return hashes

    def spans(self, first: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """Return the raw text of each word range ``[first, stop)``."""
        raw = self.raw
        return [
            raw[start:end]
            for start, end in zip(
                self.starts[first].tolist(), self.ends[stop - 1].tolist()
            )
        ]


class Vocabulary:
    """A sorted set of hashes with a prefilter, optimised for bulk lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = 2 ** min(len(keys).bit_length() + 5, 23) - 1
        self._possible = np.zeros(self._mask + 1, np.bool_)
        self._possible[keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the hashes found in the vocabulary, and their indices in ``keys``."""
        positions = np.flatnonzero(self._possible.take(hashes & self._mask))
        candidates = hashes[positions]
        key_indices = np.searchsorted(self.keys, candidates)
        is_match = self.keys.take(key_indices, mode="clip") == candidates
        return positions[is_match], key_indices[is_match]


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> np.uint64(30))
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each n-gram defined by ``offsets`` that lies within a single text.

    For example, ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams with a one-word gap.
    """
    max_offset = offsets[-1]
    if not max_offset:
        return hashes, np.arange(len(hashes))
    count = max(len(hashes) - max_offset, 0)
    combined = np.zeros(count, np.int64)
    for offset, multiplier in zip(offsets, mix(np.array(offsets, np.int64) + 1) | 1):
        combined += hashes[offset : offset + count] * multiplier
    positions = np.flatnonzero(text_indices[:count] == text_indices[max_offset:])
    return mix(combined[positions]), positions


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``: the start offset of each group, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), np.bool_)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
    return _UNICODE_PUNCTUATION.sub(" ", normalized).encode()
