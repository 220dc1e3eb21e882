"""Brute-force reference implementations of the corpus operators over ``{doc_id: text}`` mappings."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

Texts = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def jaccard_groups(
    texts: Texts, shingle_words: int = 5, threshold: float = 0.75
) -> list[tuple]:
    """Find connected components of the Jaccard similarity graph, comparing every pair that shares a shingle.

    Return one row per document: id, distinct shingle count, smallest id in its component and degree.
    """
    shingle_sets = {}
    inverted_index = defaultdict(set)
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = (
            set(build_ngrams(words, min(shingle_words, len(words)))) if words else set()
        )
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].add(doc_id)
    min_jaccard = Fraction(str(threshold))
    neighbours = {
        doc_id: [
            other
            for other in set().union(*(inverted_index[shingle] for shingle in shingles))
            - {doc_id}
            if (overlap := len(shingles & shingle_sets[other]))
            >= min_jaccard * (len(shingles) + len(shingle_sets[other]) - overlap)
        ]
        for doc_id, shingles in shingle_sets.items()
    }
    component = {}
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, len(shingle_sets[doc_id]), component[doc_id], len(neighbours[doc_id]))
        for doc_id in texts
    ]


def remove_duplicate_substrings(texts: Texts, window_words: int = 20) -> list[tuple]:
    """Return each document's id, deduplicated text, original word count and removed word count."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start, window in enumerate(build_ngrams(words, window_words)):
            if window in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(window)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        rows.append((doc_id, deduplicated_text, len(words), len(removed_positions)))
    return rows


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = build_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
