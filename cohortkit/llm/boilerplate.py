"""Detection of boilerplate phrases, which occur in too many documents to be used as shuffle keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import Columns
from cohortkit.llm.words import Vocabulary, distinct

PHRASE_COUNTS_SCHEMA = "doc_id bigint, phrase bigint, sightings bigint"
PROFILE_CHUNK_BYTES = 2**22
MIN_OCCURRENCES = 16
MAX_PHRASES = 2**18


def count_frequent_phrases(phrase_hashes: np.ndarray, doc_ids: np.ndarray) -> Columns:
    """Return :data:`PHRASE_COUNTS_SCHEMA` rows for the phrase hashes that are frequent in one chunk of the corpus."""
    sorted_hashes = np.sort(phrase_hashes)
    shifted_hashes = sorted_hashes[MIN_OCCURRENCES - 1 :]
    frequent = distinct(
        shifted_hashes[shifted_hashes == sorted_hashes[: len(shifted_hashes)]]
    )
    positions, vocab_indices = Vocabulary(frequent).find(phrase_hashes)
    min_doc_ids = np.full(len(frequent), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, vocab_indices, doc_ids[positions])
    return {
        "doc_id": min_doc_ids,
        "phrase": frequent,
        "sightings": np.bincount(vocab_indices, minlength=len(frequent)),
    }


class Boilerplate(Vocabulary):
    """The most frequent phrases in the corpus, with their counts (``sightings``) and lowest ids seen (``first_ids``).

    The list only affects how work is distributed: results are the same whichever phrases it contains. It is capped at
    :data:`MAX_PHRASES` so that it can be sent to every task.
    """

    def __init__(self, sightings: DataFrame):
        table = (
            sightings.where(F.col("phrase").isNotNull())
            .groupBy("phrase")
            .agg(F.sum("sightings").alias("sightings"), F.min("doc_id").alias("doc_id"))
            .orderBy(F.desc("sightings"), "phrase")
            .limit(MAX_PHRASES)
            .toArrow()
            .sort_by("phrase")
        )
        super().__init__(table["phrase"].to_numpy())
        self.sightings = table["sightings"].to_numpy()
        self.first_ids = table["doc_id"].to_numpy()
