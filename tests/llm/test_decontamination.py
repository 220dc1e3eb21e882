import math
from collections import Counter

import numpy as np
import pytest

from cohortkit.llm import decontamination
from cohortkit.llm.decontamination import decontaminate, find_leaks
from cohortkit.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def find_leaks_brute_force(texts, items, threshold):
    def get_shingles(words, width):
        return list(zip(*(words[offset:] for offset in range(width))))

    doc_freq = Counter(word for item in items for word in set(item))
    idf = {
        word: 1 + round(math.log2((len(items) + 1) / (count + 1)))
        for word, count in doc_freq.items()
    }
    for item_id, item in enumerate(items):
        width = min(len(item), 5)
        weights = {
            shingle: sum(map(idf.get, shingle)) for shingle in get_shingles(item, width)
        }
        for doc_id, text in enumerate(texts):
            size, doc_shingles = min(len(item), len(text)), get_shingles(text, width)
            windows = (
                doc_shingles[start : start + size - width + 1]
                for start in range(len(text) - size + 1)
            )
            overlaps = [
                sum(map(weights.get, weights.keys() & window)) for window in windows
            ]
            if (similarity := max(overlaps) / sum(weights.values())) >= threshold:
                yield doc_id, item_id, overlaps.index(max(overlaps)), size, similarity


def test_sliding_simhash_matches_per_window_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 20_000)
    weights = rng.integers(1, 16, 20_000).astype(np.uint8)
    signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64) * 2.0 - 1
    starts = np.array([0, 1, 9_000, 15_000])
    for size in (1, 30, 4_096):
        bit_sums = np.array(
            [
                weights[start : start + size] @ signs[start : start + size]
                for start in starts
            ]
        )
        assert (
            SlidingSimHash(hashes, weights).fingerprints(starts, size)
            == np.packbits(bit_sums > 0).view("u8")
        ).all()


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    noise = rng.random((4_000, 64)) < rng.random((4_000, 1)) * (radius + 1) / 32
    probes = np.tile(indexed, 20) ^ np.packbits(noise).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(HammingIndex(indexed, radius).within_radius(probes), expected)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 2**19, 2**17])
def test_finds_all_verbatim_copies_at_correct_offsets(
    frame, docs_of, writer, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = {
        length: " ".join([f"item{length}", *writer.words(length - 1)])
        for length in [*range(1, 70), 700]
    }
    texts = {-i: writer.prose(400) for i in range(1, 100)}
    expected = []
    for length, item in items.items():
        for offset in range(12):
            variant = item.upper().replace(" ", ",\n") if offset % 2 else item
            texts[length * 100 + offset] = (
                f"{writer.prose(offset)} “{variant}” {writer.prose(offset % 3)}"
            )
            expected.append((length * 100 + offset, length, offset, length, 1.0))
    assert_rows_equal(
        find_leaks(docs_of(texts), frame(items.items(), ITEM_SCHEMA)), expected
    )


def test_finds_lightly_edited_copies_but_not_truncated_or_reordered_copies(
    frame, docs_of, writer
):
    items = {item_id: writer.prose(50) for item_id in range(100)}
    texts = {}
    for item_id, item in items.items():
        words = item.split()
        variants = (
            writer.edited(item, 1),
            " ".join(words[:25]),
            " ".join(writer.random.sample(words, 50)),
        )
        for variant_index, text in enumerate(variants):
            texts[3 * item_id + variant_index] = (
                f"{writer.prose(30)} {text} {writer.prose(30)}"
            )
    leaks = find_leaks(docs_of(texts), frame(items.items(), ITEM_SCHEMA)).collect()
    assert all(
        leak.doc_id == 3 * leak.item_id and 0.75 <= leak.similarity < 1
        for leak in leaks
    )
    assert len(leaks) >= 97


@pytest.mark.parametrize(
    ("threshold", "at_once"), [(0.75, None), (0.75, 7), (0.4, None)]
)
def test_leaks_in_edited_copies_match_brute_force(
    frame, docs_of, writer, monkeypatch, threshold, at_once
):
    if at_once:
        monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
        monkeypatch.setattr(decontamination, "_WORDS_AT_ONCE", at_once)
    items = [
        *map(writer.words, (3, 12, 30, 35, 40, 45, 50, 60, 150)),
        writer.words(8) * 4,
    ]
    # Build synthetic copies with a span of words replaced, deleted or inserted.
    texts = []
    for item in items:
        for n_deleted, n_inserted in [
            (1, 1),
            (3, 3),
            (5, 5),
            (7, 7),
            (22, 22),
            (4, 0),
            (0, 4),
        ]:
            offset = writer.random.randrange(len(item))
            edited = [
                *item[:offset],
                *writer.random.sample(items[-2], n_inserted),
                *item[offset + n_deleted :],
            ]
            prefix = writer.words(writer.random.randrange(30))
            suffix = writer.words(10)
            texts += [
                edited,
                prefix + edited + suffix,
                prefix + edited + suffix + edited,
            ]
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    expected = list(find_leaks_brute_force(texts, items, threshold))
    assert sum(leak[-1] < 0.8 for leak in expected) >= 10
    assert_rows_equal(
        find_leaks(docs_of(docs), frame(benchmark, ITEM_SCHEMA), threshold=threshold),
        expected,
    )


def test_prompt_shared_by_all_items_is_not_a_leak(frame, docs_of, writer):
    prompt = writer.prose(44)
    items = {
        item_id: f"{prompt} {' '.join(f'answer{item_id}x{i}' for i in range(9))}"
        for item_id in range(64)
    }
    texts = {1: f"{prompt} {writer.prose(30)}", 2: items[9]}
    assert_rows_equal(
        find_leaks(docs_of(texts), frame(items.items(), ITEM_SCHEMA)).select(
            "doc_id", "item_id"
        ),
        [(2, 9)],
    )


def test_handles_edge_case_rows_in_documents_and_benchmark(frame, docs_of, writer):
    item = writer.prose(30)
    null_id_item = writer.prose(20)
    benchmark = with_conflicting_columns(
        frame(
            [
                (1, item),
                (1, item),
                (None, null_id_item),
                *enumerate(BLANK_TEXTS),
                (5, "?!"),
            ],
            ITEM_SCHEMA,
        )
    )
    chunk_boundary_text, long_text = (
        f"{writer.prose(n_words)} {item}" for n_words in (2**15 - 10, 150_000)
    )
    rows = [
        *enumerate(BLANK_TEXTS),
        (3, chunk_boundary_text),
        (4, long_text),
        (5, null_id_item),
        (5, null_id_item),
        (None, item),
    ]
    docs = with_conflicting_columns(
        docs_of([*rows, (6, "clean"), (6, "clean")], 1), "item_id", "similarity"
    )
    leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "start")
    assert_rows_equal(
        leaks, [(3, 1, 2**15 - 10), (4, 1, 150_000), (5, None, 0), (5, None, 0)]
    )
    assert_rows_equal(
        decontaminate(docs, benchmark), docs.where("doc_id IN (0, 1, 2, 6)").collect()
    )


def test_handles_empty_inputs(frame, docs_of):
    assert_rows_equal(
        decontaminate(docs_of({1: "a text"}), frame([], ITEM_SCHEMA)), [(1, "a text")]
    )
    assert find_leaks(docs_of({}), frame([(1, "an item")], ITEM_SCHEMA)).collect() == []
