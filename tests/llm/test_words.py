import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm.batches import chunk_slices
from cohortkit.llm.words import Vocabulary, Words, hash_ngrams

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é \t\n\r\x0b\x0c\x1c\xa0", max_size=60).map(str.encode), max_size=6
)


def get_word_bytes(words: Words) -> list[bytes]:
    indices = np.arange(len(words.starts))
    return words.spans(indices, indices + 1)


@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(texts)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in text.split()
    ]
    assert list(zip(words.owners, get_word_bytes(words))) == expected


@given(TEXTS_STRATEGY, st.integers(0, 45))
def test_words_of_any_length_map_one_to_one_to_hashes(texts, padding):
    words = Words([text.replace(b"a", b"a" * padding) for text in texts])
    pairs = set(zip(get_word_bytes(words), words.hashes()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_folding_normalizes_case_unicode_punctuation_and_invalid_utf8():
    texts = ["Straße, “café”—ﬁn!".encode(), "STRASSE CAFÉ fin".encode(), b"\xff ok"]
    assert get_word_bytes(Words.folded(texts)) == [
        b"strasse",
        "café".encode(),
        b"fin",
    ] * 2 + ["�".encode(), b"ok"]


def test_ngram_hashes_respect_word_order_gaps_and_text_boundaries():
    words = Words([b"a b a b", b"a", b"b x a"])
    bigrams, positions = hash_ngrams(words.hashes(), words.owners, (0, 1))
    skipgrams, _ = hash_ngrams(words.hashes(), words.owners, (0, 2))
    assert positions.tolist() == [0, 1, 2, 5, 6]
    assert bigrams[0] == bigrams[2] != bigrams[1] != skipgrams[-1]


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-300, 300)))
def test_vocabulary_lookup_matches_exactly_its_keys(keys, extra_queries):
    keys, queries = np.array(sorted(keys), np.int64), np.array(
        [*extra_queries, *keys], np.int64
    )
    query_indices, key_indices = Vocabulary(keys).find(queries)
    assert query_indices.tolist() == np.flatnonzero(np.isin(queries, keys)).tolist()
    assert (keys[key_indices] == queries[query_indices]).all()


def test_chunk_slices_cover_all_items_and_split_after_oversized_item():
    assert list(chunk_slices(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert not list(chunk_slices(np.zeros(0, int), 10))
