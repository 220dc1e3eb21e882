from fractions import Fraction
from itertools import combinations, compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm import jaccard, parcels
from cohortkit.llm.jaccard import drop_near_duplicates, jaccard_groups
from cohortkit.llm.shingle_sets import (
    hamming_distances,
    in_clique,
    intersection_sizes,
    signatures,
)
from cohortkit.operators import joins
from tests.llm import brute_force
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal

SET_STRATEGY = st.sets(st.integers(-400, 400), min_size=1)


@pytest.fixture
def corpus(writer):
    """Return exact and near duplicates, an edit chain, prefixes and texts sharing a passage, with random IDs."""
    base_text = writer.prose(90)
    passage = writer.prose(60)
    edit_chain = [writer.prose(120)]
    words = writer.words(200)
    for _ in range(14):
        edit_chain.append(writer.edited(edit_chain[-1], 2))
    texts = [
        *[writer.prose(40)] * 100,
        *(writer.edited(base_text, i % 5) for i in range(70)),
        *(f"{writer.prose(prefix_length)} {passage}" for prefix_length in range(1, 60)),
        *edit_chain,
        *(" ".join(words[:length]) for length in range(1, 200, 7)),
        *(writer.prose(length) for length in range(1, 30)),
        *BLANK_TEXTS * 2,
        *(
            "One two",
            "one\tTWO",
            "one two three",
            "É a b c d",
            "é a b c d",
            "x " * 50,
            "x " * 5,
        ),
    ]
    return dict(zip(writer.random.sample(range(-500, 10**12), len(texts)), texts))


@given(SET_STRATEGY, SET_STRATEGY)
def test_bitmap_signatures_give_upper_bound_on_overlap(left, right):
    sets = [np.array(sorted(values), np.int64) for values in (left, right)]
    bitmaps = signatures(sets)
    assert hamming_distances(bitmaps[0], bitmaps[1:])[0] <= len(left ^ right)
    assert intersection_sizes(sets[0], sets).tolist() == [len(left), len(left & right)]


@given(
    st.lists(st.sets(st.integers(0, 60), max_size=8), min_size=2),
    st.sampled_from(["3/5", "3/4", "1"]),
)
def test_all_pairs_in_clique_meet_threshold(diffs, threshold):
    sets = [set(range(40)) ^ diff for diff in diffs]
    clique_mask = in_clique(
        np.arange(40),
        [np.array(sorted(values)) for values in sets],
        Fraction(threshold),
    )
    assert all(clique_mask[i] for i, diff in enumerate(diffs) if not diff)
    for left, right in combinations(compress(sets, clique_mask), 2):
        assert Fraction(len(left & right), len(left | right)) >= Fraction(threshold)


def test_near_duplicate_cluster_avoids_pairwise_comparison(
    docs_of, writer, monkeypatch
):
    text = writer.prose(200)
    original_tiles = jaccard._tiles
    tile_row_counts = []

    def tiles_spy(*args):
        tiles, buckets = original_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles, buckets

    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 10)
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    near_duplicates = [writer.edited(text, 2) for _ in range(400)]
    outliers = [writer.edited(text, n_edits) for n_edits in (4, 5, 6, 9)]
    texts = dict(enumerate([*near_duplicates, *outliers, *near_duplicates[:20]]))
    assert_rows_equal(jaccard_groups(docs_of(texts)), brute_force.jaccard_groups(texts))
    # Building a tile for every pair of the 40 blocks would produce 40 rows per document.
    assert sum(tile_row_counts) < 5 * len(texts)


def test_groups_and_link_counts_match_brute_force(docs_of, corpus):
    assert_rows_equal(
        jaccard_groups(docs_of(corpus)), brute_force.jaccard_groups(corpus)
    )


def test_matches_brute_force_with_small_tiles_shuffle_joins_and_custom_settings(
    docs_of, corpus, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 9)
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    actual = jaccard_groups(docs_of(corpus, 1), shingle_words=2, threshold=0.6)
    assert_rows_equal(actual, brute_force.jaccard_groups(corpus, 2, 0.6))


def test_handles_edge_case_rows_and_threshold_boundary(docs_of, writer):
    short_text = " ".join("abcdefg")
    long_text = writer.prose(60_000)
    texts = {
        1: short_text,
        2: f"{short_text} h",
        3: f"{short_text} i j",
        4: long_text,
        5: writer.edited(long_text, 900),
        6: None,
        7: "a",
    }
    rows = [*texts.items(), (1, short_text), (7, "b"), (7, None), (None, short_text)]
    expected = brute_force.jaccard_groups(texts)
    assert [row[2] for row in expected] == [1, 1, 3, 4, 4, 6, 7]
    assert_rows_equal(
        jaccard_groups(
            with_conflicting_columns(
                docs_of(rows), "n_shingles", "component_id", "anchor"
            )
        ),
        expected,
    )


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(docs_of, writer):
    text = writer.prose(80)
    docs = with_conflicting_columns(
        docs_of(
            [
                (5, text),
                (3, text),
                (3, text),
                (4, writer.edited(text, 1)),
                (8, ""),
                (9, ""),
            ]
        )
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        docs.where("doc_id IN (3, 8, 9)").distinct().collect(),
    )


def test_empty_input_returns_no_rows(docs_of):
    assert jaccard_groups(docs_of({})).collect() == []


def test_rejects_zero_threshold(docs_of):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_groups(docs_of({}), threshold=0)
