import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from cohortkit.operators.joins import (
    TILE_KEYS,
    apply_bloom_filter,
    shard_for_block_join,
)
from tests.support import assert_rows_equal

SCHEMA = "id bigint, term string, count bigint"


def documents(seed, size):
    """Generate document term counts from a skewed vocabulary, with a third duplicates and a few very long documents."""
    rng = random.Random(seed)
    vocabulary = [f"term{i}" for i in range(400)]
    weights = [1 / rank for rank in range(1, 401)]
    lengths = [rng.choice([1, 2, 4, 8, 8, 16, 16, 16, 900]) for _ in range(size)]
    term_counts = {
        doc_id: Counter(rng.choices(vocabulary, weights, k=length))
        for doc_id, length in enumerate(lengths)
    }
    term_counts.update(
        {doc_id: Counter(term0=1, term7=2) for doc_id in range(0, size, 3)}
    )
    return term_counts | {size: Counter({f"only{seed}": 1})}


def cosine_similarity(query, target):
    dot = sum(count * target[term] for term, count in query.items())
    return round(dot / (math.hypot(*query.values()) * math.hypot(*target.values())), 9)


def test_block_join_with_estimated_sizes_splits_hot_key_and_preserves_all_pairs(spark):
    left = spark.range(1_500).selectExpr("id", "greatest(id, 999) AS key")
    right = spark.range(900, 1_500).selectExpr(
        "id AS other", "greatest(id, 999) AS key"
    )
    left_tiles, right_tiles = shard_for_block_join(left, right, ["key"], 200, 200, 10)
    pairs = left_tiles.join(right_tiles, ["key", *TILE_KEYS])
    assert_rows_equal(
        pairs.selectExpr("count(*)", "count(DISTINCT id, other)"), [(100_500, 100_500)]
    )
    assert left_tiles.groupBy("key", *TILE_KEYS).count().where("count > 400").isEmpty()


def test_bloom_filter_retains_matching_keys_with_few_false_positives(spark):
    df = spark.range(5_000).selectExpr("id", "xxhash64(id) AS place")
    retained_ids = {
        row.id
        for row in apply_bloom_filter(df, df.where("id < 100"), "place").collect()
    }
    assert retained_ids >= set(range(100)) and len(retained_ids) < 110
