import pytest

from cohortkit.llm import parcels
from cohortkit.llm.substrings import remove_repeated_passages
from cohortkit.operators import joins
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_removed")


@pytest.fixture
def corpus(writer):
    """Return boilerplate, exact and near duplicates, excerpts of one passage and repetitive texts, with random IDs."""
    footer = writer.prose(45)
    passage_words = writer.words(120)
    texts = [
        *(
            f"{writer.prose(n_words)}\n{footer}\t{writer.prose(n_words % 7)}"
            for n_words in range(1, 70)
        ),
        *[writer.prose(50)] * 60,
        *(writer.edited(" ".join(passage_words), 3) for _ in range(8)),
        *(
            "  \n".join(passage_words[start : start + length])
            for start in (0, 33)
            for length in (19, 20, 21, 40)
        ),
        *(" ".join(writer.random.choices("01", k=900)) for _ in range(3)),
        *("ha " * 90, "a b c " * 30, " ".join(passage_words).upper(), *BLANK_TEXTS),
    ]
    return dict(zip(writer.random.sample(range(-500, 10**12), len(texts)), texts))


@pytest.mark.parametrize(("window_words", "partitions"), [(20, 1), (20, 8), (3, 2)])
def test_deduplicated_texts_match_brute_force(
    docs_of, corpus, window_words, partitions
):
    deduplicated = remove_repeated_passages(
        docs_of(corpus, partitions), window_words=window_words
    )
    assert_rows_equal(
        deduplicated.select(*RESULT_COLUMNS),
        remove_duplicate_substrings(corpus, window_words),
    )


def test_large_data_plan_finds_duplicate_at_end_of_long_document(
    docs_of, writer, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    passage = writer.prose(55)
    texts = {1: passage, 2: f"{passage} {writer.prose(150_000)} {passage}"}
    rows = (
        remove_repeated_passages(docs_of(texts))
        .orderBy("doc_id")
        .select("removed")
        .collect()
    )
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [],
        [(0, 55), (150_055, 150_110)],
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(docs_of, writer):
    text = writer.prose(30)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text),
        (4, None),
        (5, "b"),
        (5, "a"),
    ]
    deduplicated = remove_repeated_passages(
        with_conflicting_columns(docs_of(rows), "n_words", "removed", "start")
    )
    expected = remove_duplicate_substrings({2: text, 3: text, 4: None, 5: "a"})
    assert_rows_equal(
        deduplicated.select(*RESULT_COLUMNS, "row", "start"),
        [(*row, "own row", "own start") for row in expected],
    )


def test_empty_input_returns_no_rows(docs_of):
    assert remove_repeated_passages(docs_of({})).collect() == []
