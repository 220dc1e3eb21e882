import numpy as np
import pytest

from cohortkit.llm import toxicity
from cohortkit.llm.corpus import labelled_sample
from cohortkit.llm.descent import Ftrl
from cohortkit.llm.toxicity import fit_toxicity
from tests.llm.texts import BLANK_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture
def fit(frame, docs_of):
    def fit_model(clean, toxic, **kwargs):
        labels = [
            (doc_id, int(doc_id >= len(clean)))
            for doc_id in range(len(clean) + len(toxic))
        ]
        return fit_toxicity(
            docs_of(list(enumerate([*clean, *toxic]))),
            frame(labels, LABEL_SCHEMA),
            **kwargs,
        )

    return fit_model


def scores(model, texts):
    return model.probabilities([text.encode() for text in texts])


def test_ftrl_step_matches_published_update_rule():
    optimiser = Ftrl(alpha=0.5, beta=1, l1=0.6, l2=1, dropout=0, epochs=1)
    weights, _ = optimiser.fit(
        [np.array([0, 1])], np.array([1.0, 2.0, 5.0]), np.array([1])
    )
    # The gradients are -0.5 and -1. Only the second exceeds l1 in magnitude; its learning rate is 0.5 / (1 + 1).
    assert weights == pytest.approx([0, (1 - 0.6) / (2 / 0.5 + 1), 0])


@pytest.mark.parametrize("shard_bytes", [toxicity.SHARD_TEXT_BYTES, 250_000])
def test_sparse_model_classifies_held_out_texts(fit, writer, monkeypatch, shard_bytes):
    monkeypatch.setattr(toxicity, "SHARD_TEXT_BYTES", shard_bytes)
    lengths = writer.random.choices(range(10, 200), k=900)
    model = fit([*map(writer.prose, lengths)], [*map(writer.insulting, lengths[:120])])
    assert (scores(model, map(writer.prose, lengths[:300])) < 0.5).mean() >= 0.99
    assert (scores(model, map(writer.insulting, lengths[:300])) >= 0.5).mean() >= 0.97
    assert len(model.weights) < 1_000
    assert scores(model, ["plain words " * 200_000 + "You NITWIT, you oaf!"])[0] >= 0.5


def test_learns_rare_toxic_term_regardless_of_shard_count(fit, writer, monkeypatch):
    # "snorkwit" is a synthetic toxic term.
    clean = [writer.prose(30) for _ in range(100)]
    toxic = [f"{writer.prose(10)} snorkwit" for _ in range(3)]
    unsharded_model = fit(clean, toxic)
    monkeypatch.setattr(toxicity, "SHARD_TEXT_BYTES", 6_000)
    sharded_model = fit(clean, toxic)
    empty_score, toxic_score = scores(sharded_model, ["", "snorkwit"])
    assert toxic_score > empty_score
    assert np.array_equal(sharded_model.features.keys, unsharded_model.features.keys)
    assert (
        np.array_equal(sharded_model.weights, unsharded_model.weights)
        and sharded_model.intercept == unsharded_model.intercept
    )


def test_skip_grams_capture_patterns_missed_by_unigrams_and_bigrams(fit, writer):
    def make_texts(template):
        return [template.format(*writer.words(3)) for _ in range(150)]

    toxic_template = "{} {} you {} toad"
    clean_template = "{} {} toad {} you"
    model = fit(make_texts(clean_template), make_texts(toxic_template), max_weights=1)
    assert (
        scores(model, make_texts(toxic_template)).min()
        > scores(model, make_texts(clean_template)).max()
    )


def test_scores_all_edge_case_rows(fit, docs_of, writer):
    model = fit(
        [writer.prose(30) for _ in range(80)] + list(BLANK_TEXTS),
        [writer.insulting(30) for _ in range(20)],
    )
    docs = with_conflicting_columns(
        docs_of(
            [
                *enumerate(BLANK_TEXTS),
                (None, "oaf dolt"),
                (7, "oaf dolt"),
                (7, "oaf dolt"),
            ]
        ),
        "score",
    )
    empty_score, toxic_score = scores(model, ["", "oaf dolt"])
    assert 0 < empty_score < 0.5 <= toxic_score <= 1
    expected = [
        (0, empty_score),
        (1, empty_score),
        (2, empty_score),
        (None, toxic_score),
        (7, toxic_score),
        (7, toxic_score),
    ]
    assert_rows_equal(model.score(docs).select("doc_id", "score"), expected)


def test_fit_handles_empty_or_single_class_training_set(fit, docs_of):
    untrained_model = fit([], [])
    assert_rows_equal(untrained_model.score(docs_of({1: "text"})), [(1, "text", 0.5)])
    assert untrained_model.score(docs_of({})).collect() == []
    assert scores(fit(["a b", "a c", None], []), ["a b"])[0] < 0.5


def test_labelled_sample_respects_limit_and_ignores_invalid_labels(frame, docs_of):
    docs = with_conflicting_columns(
        docs_of([(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]),
        "toxic",
    )
    labels = with_conflicting_columns(
        frame([(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)], LABEL_SCHEMA),
        "text",
    )
    assert collect_sorted_rows(labelled_sample(docs, labels, "toxic", 10)) == [
        (1, "a", 1),
        (2, None, 0),
    ]
    assert labelled_sample(docs, labels, "toxic", 1).count() == 1
