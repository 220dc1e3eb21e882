import numpy as np
import pytest

from cohortkit.llm.quality_rules import (
    RULES,
    Rule,
    fit_label_model,
    apply_quality_rules,
    compute_text_stats,
)
from tests.llm.brute_force import text_counts
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_base_counts_match_brute_force(docs_of, writer):
    fragments = [
        "a",
        "b",
        "a b c",
        "É😀",
        "<#>",
        "\xa0",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\x0b",
        "\x85",
    ]
    texts = [
        "".join(writer.random.choices(fragments, k=length)) for length in range(150)
    ]
    texts += [*BLANK_TEXTS, "x " * 3, "x " * 4, writer.prose(100_000), "ha " * 50_000]
    stats = compute_text_stats(docs_of(list(enumerate(texts)))).select(
        "doc_id", *BASE_COUNT_COLUMNS
    )
    assert_rows_equal(
        stats, [(doc_id, *text_counts(text)) for doc_id, text in enumerate(texts)]
    )


def test_computes_additional_counts_for_single_document(docs_of):
    stats = compute_text_stats(
        docs_of({1: "The Élan of the cat, 12 - the end !!\n\nthe x-ray"})
    ).drop("doc_id", *BASE_COUNT_COLUMNS)
    assert stats.first().asDict() == {
        "n_lines": 2,
        "n_distinct_words": 10,
        "n_letters": 28,
        "n_capitals": 2,
        "n_letterless_words": 3,
        "n_mark_runs": 5,
        "n_stop_words": 4,
    }


def test_text_stats_plan_has_no_shuffle_or_python_udf(frame):
    plan = physical_plan(
        compute_text_stats(frame([(1, "a")], "doc_id bigint, text string").coalesce(1))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_label_model_recovers_rule_accuracies_without_labels(frame):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.6, 0.85, 0.7])
    accuracy_on_bad = np.array([0.8, 0.95, 0.6, 0.7, 0.9])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    rules = [Rule(name, f"{name} > 0", f"{name} < 0") for name in "abcde"]
    model = fit_label_model(
        frame(votes.tolist(), "a int, b int, c int, d int, e int"), rules
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


@pytest.mark.parametrize("junk", [0, 60])
def test_rejects_junk_but_keeps_document_with_one_negative_vote(docs_of, writer, junk):
    texts = {i: writer.prose(60 + i) for i in range(300)}
    texts[0] = "\n".join(f"{' '.join(writer.words(12))}\nChorus" for _ in range(9))
    texts |= {-1 - i: writer.junk(100) for i in range(junk)}
    actual = apply_quality_rules(docs_of(texts))
    assert (
        min(actual.where("doc_id = 0").select(*(rule.vote() for rule in RULES)).first())
        == -1
    )
    assert_rows_equal(
        actual.select("doc_id", "base_failed", "kept"),
        [(doc_id, False, doc_id >= 0) for doc_id in texts],
    )


def test_base_filter_handles_boundaries_and_edge_case_rows(docs_of, writer):
    fifty_words = " ".join(
        writer.vocabulary[:5] + writer.vocabulary[4::-1] + writer.vocabulary[100:140]
    )
    rows = [
        (None, fifty_words),
        (4, fifty_words),
        (4, fifty_words),
        (5, fifty_words.rpartition(" ")[0]),
        (6, f"{fifty_words} {'x ' * 51}"),
    ]
    actual = apply_quality_rules(
        with_conflicting_columns(
            docs_of([*enumerate(BLANK_TEXTS), *rows]), "kept", "n_words", "quality"
        )
    )
    expected = [
        (doc_id, doc_id not in (None, 4), doc_id in (None, 4))
        for doc_id in (0, 1, 2, None, 4, 4, 5, 6)
    ]
    assert_rows_equal(actual.select("doc_id", "base_failed", "kept"), expected)
    assert (
        not apply_quality_rules(docs_of({1: f"{fifty_words} {'x ' * 50}"}))
        .first()
        .base_failed
    )


def test_empty_input_returns_no_rows(docs_of):
    assert apply_quality_rules(docs_of({})).collect() == []
