"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

Identical word windows have the same minimiser: the short phrase in them with the smallest hash. Consecutive windows
usually share a minimiser, so they are shuffled to its bucket as one packed string, and sorting a bucket's windows
finds all their duplicates (Li et al., "Memory efficient minimum substring partitioning", 2013). Hashes are used only
for partitioning and sorting; duplicates are confirmed by comparing bytes.

To prevent skew from frequent content, boilerplate is never used as a minimiser, all-boilerplate windows are partitioned
by a hash of all their words, and strings are deduplicated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import (
    Columns,
    bucket_count,
    map_texts,
    chunk_slices,
    text_chunks,
)
from cohortkit.llm.boilerplate import (
    PHRASE_COUNTS_SCHEMA,
    PROFILE_CHUNK_BYTES,
    Boilerplate,
    count_frequent_phrases,
)
from cohortkit.llm.corpus import (
    unnest_columns,
    nest_columns,
    text_or_empty,
    deduplicate_documents,
    split_words,
)
from cohortkit.llm.parcels import ColumnEncoding, shuffle_packed
from cohortkit.llm.words import (
    Words,
    counts_to_offsets,
    hash_ngrams,
    mix,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.runtime import materialize

BUCKET_TEXT_BYTES = 2 * 2**20
MINIMISER_WORDS = 3

_COMPARE_BATCH_SIZE = 2**14
_NO_MINIMISER = np.iinfo(np.int64).max
_COLUMN_ENCODINGS = {
    "doc_id": ColumnEncoding.NUMBERS,
    "start": ColumnEncoding.NUMBERS,
    "windows": ColumnEncoding.NUMBERS,
    "words": ColumnEncoding.LINES,
}


def remove_repeated_passages(docs: DataFrame, *, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position. Windows are matched against the original input, without
    normalising words. ``text`` is replaced by the remaining words joined by single spaces. Adds ``n_words`` (the input
    word count), ``n_removed`` and ``removed``: the zero-based ``start`` and ``stop`` word offsets of each removed run.

    Null text becomes an empty string, and texts shorter than a window keep all their words. Rows with a null id are
    dropped, and duplicate ids are reduced to one row, keeping the minimum text.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_documents(docs)
    joined_df = nest_columns(docs, doc_id=F.col("doc_id")).join(
        broadcast_if_small(_find_runs_to_remove(docs, window_words)), "doc_id", "left"
    )
    joined_df = joined_df.withColumn("text", F.col("row.text")).select(
        "row",
        F.coalesce("removed", F.array()).alias("removed"),
        split_words(text_or_empty()).alias("words"),
    )
    n_words = F.size("words")
    retained_runs = F.zip_with(
        F.array_prepend("removed.stop", 0),
        F.array_append("removed.start", n_words),
        lambda start, stop: F.slice("words", start + 1, stop - start),
    )
    return unnest_columns(
        joined_df,
        text=F.array_join(F.flatten(retained_runs), " "),
        n_words=n_words.cast("bigint"),
        n_removed=F.aggregate(
            "removed",
            F.lit(0).cast("bigint"),
            lambda acc, run: acc + run.stop - run.start,
        ),
        removed=F.col("removed"),
    )


def _find_runs_to_remove(docs: DataFrame, window_words: int) -> DataFrame:
    """Return sorted, non-overlapping word runs as ``removed`` for each document that contains duplicate windows."""
    phrase_words = min(MINIMISER_WORDS, window_words)
    profile_df = materialize(
        map_texts(
            docs,
            partial(_profile_chunk, phrase_words),
            f"{PHRASE_COUNTS_SCHEMA}, size bigint",
            PROFILE_CHUNK_BYTES,
        )
    )
    num_buckets = bucket_count(
        docs.sparkSession,
        profile_df.agg(F.sum("size")).first()[0] or 0,
        BUCKET_TEXT_BYTES,
    )
    map_fn = partial(_super_k_mers, window_words, phrase_words, Boilerplate(profile_df))
    reduce_fn = partial(_find_repeated_runs, window_words)
    duplicates_df = shuffle_packed(
        docs,
        map_fn,
        _COLUMN_ENCODINGS,
        num_buckets,
        reduce_fn,
        "doc_id bigint, start int, stop int",
    )
    spans_df = (
        duplicates_df.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("stop")).alias("stops"),
        )
    )
    merged_df = spans_df.selectExpr(
        "doc_id",
        "filter(starts, (start, place) -> start > coalesce(get(stops, place - 1), -1)) AS start",
        "filter(stops, (stop, place) -> coalesce(stop < get(starts, place + 1), true)) AS stop",
    )
    return merged_df.select("doc_id", F.arrays_zip("start", "stop").alias("removed"))


def _profile_chunk(
    phrase_words: int, ids: np.ndarray, texts: list[bytes]
) -> Iterator[Columns]:
    words = Words(texts)
    phrases, positions = hash_ngrams(words.hashes(), words.owners, range(phrase_words))
    yield count_frequent_phrases(phrases, ids[words.owners[positions]])
    yield {"size": [len(words.raw)]}


def _super_k_mers(
    window_words: int,
    phrase_words: int,
    boilerplate: Boilerplate,
    ids: np.ndarray,
    texts: list[bytes],
) -> Iterator[Columns]:
    """Yield runs of windows that share a minimiser. Duplicates of an earlier run in the chunk have empty ``words``."""
    id_order = np.argsort(ids)
    ids, texts = ids[id_order], pa.array(
        [b" ".join(texts[row].split()) for row in id_order], pa.large_binary()
    )
    runs = pa.concat_tables(
        pa.table(
            _minimiser_runs(
                window_words, phrase_words, boilerplate, ids[rows], Words(chunk_texts)
            )
        )
        for rows, chunk_texts in text_chunks(texts)
    )
    run_texts = runs["words"].combine_chunks()
    codes = run_texts.dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(np.maximum.accumulate(codes))
    columns = {name: runs[name].to_numpy() for name in ("doc_id", "start", "windows")}
    partition_keys = np.where(is_first, runs["minimiser"].to_numpy(), columns["doc_id"])
    yield {
        **columns,
        "route": mix(partition_keys),
        "words": pc.if_else(is_first, run_texts, b""),
    }


def _minimiser_runs(
    window_words: int,
    phrase_words: int,
    boilerplate: Boilerplate,
    ids: np.ndarray,
    words: Words,
) -> Columns:
    hashes = words.hashes()
    windows = _window_starts(words, window_words)
    phrases, positions = hash_ngrams(hashes, words.owners, range(phrase_words))
    ranks = np.full(len(hashes), _NO_MINIMISER)
    ranks[positions] = phrases
    ranks[positions[boilerplate.find(phrases)[0]]] = _NO_MINIMISER
    minimisers = _sliding_minimum(ranks, window_words - phrase_words + 1)[windows]
    is_boilerplate = minimisers == _NO_MINIMISER
    minimisers[is_boilerplate] = _fingerprints(
        hashes, windows[is_boilerplate], window_words
    )
    run_starts, run_lengths = find_runs(minimisers, words.owners[windows])
    word_starts = windows[run_starts]
    text_indices = words.owners[windows[run_starts]]
    return {
        "minimiser": minimisers[run_starts],
        "doc_id": ids[text_indices],
        "start": word_starts - words.bounds[text_indices],
        "windows": run_lengths,
        "words": pa.array(
            words.spans(word_starts, word_starts + run_lengths + window_words - 1),
            pa.binary(),
        ),
    }


def _find_repeated_runs(window_words: int, bucket: Columns) -> Columns:
    """Return the word runs covered by the bucket's duplicate windows."""
    words = Words(bucket["words"].to_pylist())
    window_counts = bucket["windows"]
    doc_ids = bucket["doc_id"].repeat(window_counts)
    starts = concat_ranges(bucket["start"], window_counts)
    is_duplicate = (words.counts == 0).repeat(window_counts)
    windows = _window_starts(words, window_words)
    window_rows = np.flatnonzero(~is_duplicate)

    # Sorting by the sum of word hashes rules out most windows. The remaining candidates are compared by exact text.
    prefix_sums = counts_to_offsets(words.hashes())
    window_sums = prefix_sums[windows + window_words] - prefix_sums[windows]
    order = np.argsort(window_sums)
    _, group_sizes = find_runs(window_sums[order])
    order = order[(group_sizes > 1).repeat(group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    offsets = counts_to_offsets(group_sizes)
    for batch in chunk_slices(group_sizes, _COMPARE_BATCH_SIZE):
        candidates = order[offsets[batch.start] : offsets[batch.stop]]
        texts = pa.array(
            words.spans(windows[candidates], windows[candidates] + window_words),
            pa.large_binary(),
        )
        codes = texts.dictionary_encode().indices.to_numpy()
        candidate_rows = window_rows[candidates]
        earliest_first = np.lexsort(
            (starts[candidate_rows], doc_ids[candidate_rows], codes)
        )
        is_duplicate[
            candidate_rows[earliest_first[~run_start_mask(codes[earliest_first])]]
        ] = True

    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    run_starts, run_lengths = find_runs(doc_ids, starts - np.arange(len(starts)))
    return {
        "doc_id": doc_ids[run_starts],
        "start": starts[run_starts],
        "stop": starts[run_starts] + run_lengths + window_words - 1,
    }


def _window_starts(words: Words, window_words: int) -> np.ndarray:
    return concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
    )


def _fingerprints(
    hashes: np.ndarray, starts: np.ndarray, window_words: int
) -> np.ndarray:
    fingerprints = np.zeros(len(starts), np.int64)
    for offset in range(window_words):
        fingerprints = mix(fingerprints + hashes[starts + offset])
    return fingerprints


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
