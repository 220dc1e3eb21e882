"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

A text leaks an item if one of its item-sized windows contains a large enough weighted fraction of the item's word
shingles. The benchmark is indexed in blocks of bounded size that are sent to the tasks, so the corpus is only scanned.

An item's anchors are its rarest shingles, chosen so that the remaining ones cannot reach the threshold (the prefix
filter of Chaudhuri, Ganti and Kaushik, 2006). Every shingle of a text is looked up among the anchors, and every window
around a hit is scored. No window that reaches the threshold can be missed, however the copy was edited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import (
    Columns,
    map_texts,
    apply_text_udf,
    chunk_slices,
    text_chunks,
)
from cohortkit.llm.words import (
    Vocabulary,
    Words,
    counts_to_offsets,
    distinct,
    hash_ngrams,
    mix,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from cohortkit.operators.joins import broadcast_if_small, union_all
from cohortkit.runtime import materialize

INDEX_BYTES = 64 * 2**20
WEIGHT_SLOTS = 2**20
MAX_WEIGHT = 15

_LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, start int, n_words int, similarity double"
)
_INDEX_BYTES_PER_WORD = 128
_HITS_AT_ONCE = 2**18
_WORDS_AT_ONCE = 2**18


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Return one row per ``benchmark`` item (``item_id``, ``text``) found in a document, verbatim or lightly edited.

    Returns ``doc_id``, ``item_id``, the ``start`` and ``n_words`` of the best window (the first one, on a tie), and
    its ``similarity``: the weighted fraction of the item's shingles it contains, at least ``threshold``. Shingles are
    weighted by the IDF of their words across items, so a prompt shared by all items contributes little. Case,
    punctuation and Unicode form are ignored, and an item shorter than ``shingle_words`` is a single shingle.

    The corpus is scanned once for every :data:`INDEX_BYTES` of index, about 500,000 words of items.

    Null texts and texts without words never match, on either side. Documents with a null id are dropped, while items
    with a null id are still reported. Duplicate document rows produce duplicate results; items are deduplicated.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), "text"
    ).dropna(subset="text")
    items = materialize(items.distinct())
    word_weights = _idf_weights(items)
    total_words = (
        items.select(apply_text_udf(_word_counts, "bigint").alias("each"))
        .agg(F.sum("each"))
        .first()[0]
    )
    n_blocks = max(
        1, math.ceil((total_words or 0) * _INDEX_BYTES_PER_WORD / INDEX_BYTES)
    )

    def scan_block(block_id: int) -> DataFrame:
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        texts = [text for _, chunk in text_chunks(block["text"]) for text in chunk]
        index = ItemIndex(texts, word_weights, shingle_words, threshold)
        leaks = map_texts(
            docs,
            partial(_scan_for_leaks, index, block["item_id"].combine_chunks()),
            _LEAKS_SCHEMA,
        )
        # Materialize each block's results to free its index before the next one is built.
        return leaks if n_blocks == 1 else materialize(leaks)

    return union_all(map(scan_block, range(n_blocks)))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop rows whose id is null or flagged by :func:`find_leaks`, and return the rest unchanged."""
    contaminated_ids = (
        find_leaks(docs, benchmark, **settings).select("doc_id").distinct()
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")
        .to(docs.schema)
    )


class ItemIndex:
    """Weighted shingles for a block of benchmark items, with an inverted index from anchors to items."""

    def __init__(
        self,
        texts: Sequence[bytes],
        word_weights: np.ndarray,
        shingle_words: int,
        threshold: float,
    ):
        words = Words.folded(texts)
        hashes = words.hashes()
        self.lengths = words.counts
        self.widths = np.minimum(self.lengths, shingle_words)
        self.threshold = threshold
        shingles, positions = _hash_shingles(hashes, words.owners, self.widths)
        keys, first_idx = np.unique(
            shingles + mix(words.owners[positions]), return_index=True
        )
        shingles = shingles[first_idx]
        positions = positions[first_idx]
        items = words.owners[positions]
        prefix_sums = counts_to_offsets(word_weights.take(hashes & (WEIGHT_SLOTS - 1)))
        weights = prefix_sums[positions + self.widths[items]] - prefix_sums[positions]
        self.shingles = Vocabulary(keys)
        self.shingle_weights = weights
        self.item_weights = np.bincount(items, weights, len(texts))

        _, inverse, frequency = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        common_first = np.lexsort((weights, -frequency[inverse], items))
        cum_weights = (
            np.cumsum(weights[common_first])
            - counts_to_offsets(self.item_weights)[items[common_first]]
        )
        anchors = common_first[
            cum_weights / self.item_weights[items[common_first]] >= threshold
        ]
        anchors = anchors[np.argsort(shingles[anchors])]
        self.anchor_starts, self.anchor_counts = find_runs(shingles[anchors])
        self.anchors = Vocabulary(shingles[anchors[self.anchor_starts]])
        self.anchor_items = items[anchors]

    def candidates(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of spans covering every window with an anchor, as (text, item, start, length) rows."""
        for width in set(self.widths.tolist()) - {0}:
            shingles, positions = hash_ngrams(hashes, words.owners, range(width))
            hits, anchors = self.anchors.find(shingles)
            counts = self.anchor_counts[anchors]
            for chunk in chunk_slices(counts, _HITS_AT_ONCE):
                items = self.anchor_items[
                    concat_ranges(self.anchor_starts[anchors[chunk]], counts[chunk])
                ]
                spans = self._around(
                    words, positions[hits[chunk]].repeat(counts[chunk]), items
                )
                yield from (
                    spans[batch] for batch in chunk_slices(spans[:, -1], _WORDS_AT_ONCE)
                )

    def best_windows(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and matched weight of the highest-scoring window in each span (the first one, on a tie)."""
        word_idx = concat_ranges(starts, lengths)
        bounds = counts_to_offsets(lengths)
        span_ids = np.arange(len(items)).repeat(lengths)
        window_sizes = np.minimum(self.lengths[items], lengths)
        shingles, positions = _hash_shingles(
            hashes[word_idx], span_ids, self.widths[items]
        )
        hits, vocab_idx = self.shingles.find(shingles + mix(items)[span_ids[positions]])
        order = np.lexsort((positions[hits], vocab_idx))
        positions = positions[hits[order]]
        vocab_idx = vocab_idx[order]
        hit_spans = span_ids[positions]

        # A shingle counts for windows starting between ``min_starts`` and its position: those with no earlier copy.
        min_starts = np.maximum(
            positions - (window_sizes - self.widths[items])[hit_spans],
            bounds[hit_spans],
        )
        repeats = np.flatnonzero(~run_start_mask(vocab_idx))
        min_starts[repeats] = np.maximum(
            min_starts[repeats], positions[repeats - 1] + 1
        )
        weights = self.shingle_weights[vocab_idx]
        n_bins = len(word_idx) + 1
        scores = np.cumsum(
            np.bincount(min_starts, weights, n_bins)
            - np.bincount(positions + 1, weights, n_bins)
        )[:-1]

        # A window truncated by the end of its span is contained in an earlier full one, so it is never selected.
        max_scores = np.maximum.reduceat(scores, bounds[:-1])
        best = np.flatnonzero(scores == max_scores[span_ids])
        return word_idx[best[run_start_mask(span_ids[best])]], max_scores.astype(
            np.int64
        )

    def _around(
        self, words: Words, positions: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Expand each anchor hit to a span covering its windows, merging overlapping spans per text and item."""
        order = np.lexsort((positions, items))
        positions, items = positions[order], items[order]
        text_idx = words.owners[positions]
        starts = np.maximum(
            positions + self.widths[items] - self.lengths[items], words.bounds[text_idx]
        )
        stops = np.minimum(positions + self.lengths[items], words.bounds[text_idx + 1])
        is_new_span = run_start_mask(items, text_idx)
        is_new_span[1:] |= starts[1:] >= stops[:-1]
        lengths = (
            np.maximum.reduceat(stops, np.flatnonzero(is_new_span))
            - starts[is_new_span]
        )
        return np.column_stack(
            [text_idx[is_new_span], items[is_new_span], starts[is_new_span], lengths]
        )


def _hash_shingles(
    hashes: np.ndarray, segment_ids: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a two-row array of shingle hashes and positions, using a separate shingle width for each segment."""
    results = [np.zeros((2, 0), np.int64)]
    for width in set(widths.tolist()) - {0}:
        word_idx = np.flatnonzero(widths[segment_ids] == width)
        shingles, positions = hash_ngrams(
            hashes[word_idx], segment_ids[word_idx], range(width)
        )
        results.append([shingles, word_idx[positions]])
    return np.concatenate(results, axis=1)


def _scan_for_leaks(
    index: ItemIndex, item_ids: pa.Array, ids: np.ndarray, texts: list[bytes]
) -> Iterator[Columns]:
    words = Words.folded(texts)
    hashes = words.hashes()
    matches = [np.zeros((0, 4), np.int64)]
    for spans in index.candidates(words, hashes):
        text_idx, items, span_starts, lengths = spans.T
        starts, scores = index.best_windows(hashes, items, span_starts, lengths)
        is_leak = scores / index.item_weights[items] >= index.threshold
        matches.append(np.column_stack([text_idx, items, starts, scores])[is_leak])
    text_idx, items, starts, scores = np.concatenate(matches).T
    order = np.lexsort((starts, -scores, items, text_idx))
    best = order[run_start_mask(text_idx[order], items[order])]
    yield {
        "doc_id": ids[text_idx[best]],
        "item_id": item_ids.take(items[best]),
        "start": starts[best] - words.bounds[text_idx[best]],
        "n_words": np.minimum(index.lengths[items[best]], words.counts[text_idx[best]]),
        "similarity": scores[best] / index.item_weights[items[best]],
    }


def _word_counts(texts: list[bytes]) -> np.ndarray:
    return Words.folded(texts).counts


def _idf_weights(items: DataFrame) -> np.ndarray:
    """Compute the rounded IDF weight of each word hash slot over the benchmark items."""

    def hash_to_slots(texts: list[bytes]) -> list[np.ndarray]:
        words = Words.folded(texts)
        return [
            distinct(slots)
            for slots in np.split(words.hashes() % WEIGHT_SLOTS, words.bounds[1:-1])
        ]

    item_slots = items.select(
        apply_text_udf(hash_to_slots, "array<bigint>").alias("slots")
    ).select(F.explode("slots").alias("slot"))
    slot_counts = item_slots.groupBy("slot").agg(F.count("*").alias("items")).toArrow()
    frequency = np.zeros(WEIGHT_SLOTS)
    frequency[slot_counts["slot"].to_numpy()] = slot_counts["items"].to_numpy()
    weights = np.minimum(
        1 + np.round(np.log2((items.count() + 1) / (frequency + 1))), MAX_WEIGHT
    )
    return weights.astype(np.uint8)
