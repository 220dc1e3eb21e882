import numpy as np
import pytest

from cohortkit.llm.attention import GatedAttention
from cohortkit.llm.quality_classifier import extract_passage_features, fit_quality
from cohortkit.runtime import local_frame
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    BLANK_TEXTS,
    TextGenerator,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk(
    text_generator: TextGenerator, passages_before: int, passages_after: int
) -> str:
    """Generate prose containing a single junk passage."""
    return " ".join(
        [
            text_generator.prose(64 * passages_before),
            text_generator.junk(64),
            text_generator.prose(64 * passages_after),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    text_generator = TextGenerator(seed=7)
    good_texts = [text_generator.prose(30 + i) for i in range(300)]
    bad_texts = [make_text_with_junk(text_generator, i % 4, i % 5) for i in range(100)]
    labels = local_frame(
        spark, [(doc_id, int(doc_id < 300)) for doc_id in range(400)], LABEL_SCHEMA
    )
    return fit_quality(
        local_frame(spark, enumerate(good_texts + bad_texts), DOCUMENT_SCHEMA), labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention.untrained(3, hidden=4, attention=2)
    for weights in network.weights.values():
        weights += rng.normal(size=weights.shape)
    instances = rng.normal(size=(6, 3))
    bag_sizes = np.array([1, 3, 2])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.forward(instances, bag_sizes).probability)
        ).mean()

    for name, gradient in network.gradients(instances, bag_sizes, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            network.weights[name][index] -= 1e-7


def test_passage_features_are_independent_of_batching(writer):
    texts = [writer.prose(130).encode(), b"", b" \n", writer.junk(64).encode(), b"one"]
    batch_features, passage_counts = extract_passage_features(texts, 64)
    assert passage_counts.tolist() == [3, 1, 1, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([extract_passage_features([text], 64)[0] for text in texts]),
    )


def test_attention_locates_junk_passage_using_only_document_labels(model, docs_of):
    text_generator = TextGenerator(seed=8)
    assert (
        model.probabilities(
            [text_generator.prose(40 + 9 * i).encode() for i in range(100)]
        ).min()
        > 0.5
    )
    bad_docs = docs_of(
        {
            doc_id: make_text_with_junk(text_generator, doc_id % 9, doc_id % 4)
            for doc_id in range(60)
        }
    )
    rows = model.explain(model.score(bad_docs)).collect()
    assert all(
        row.score < 0.3 and np.argmax(row.attention) == row.doc_id % 9 for row in rows
    )


def test_attention_covers_last_passage_of_long_document(model, writer):
    attention = model.attention([make_text_with_junk(writer, 2_000, 0).encode()])[0]
    assert (len(attention), attention.argmax(), attention.sum()) == (
        2_001,
        2_000,
        pytest.approx(1),
    )


def test_scores_edge_case_rows_and_leaves_retained_rows_unchanged(
    model, docs_of, writer
):
    good_text = writer.prose(100)
    docs = with_conflicting_columns(
        docs_of(
            [(None, good_text), (5, good_text), (5, good_text), (6, writer.junk(100))]
        ),
        "score",
    )
    assert_rows_equal(
        model.keep(docs, 0.3), docs.where("doc_id IS DISTINCT FROM 6").collect()
    )
    empty_score = model.probabilities([b""])[0]
    assert_rows_equal(
        model.score(docs_of(list(enumerate(BLANK_TEXTS)))).select("score"),
        [(empty_score,)] * 3,
    )


def test_fit_handles_no_examples_or_all_exceeding_max_passages(frame, docs_of, writer):
    docs = docs_of({1: writer.prose(200)})
    labels = frame([(1, 1)], LABEL_SCHEMA)
    assert fit_quality(docs, labels, max_passages=3).score(docs).first().score == 0.5
    assert fit_quality(docs_of({}), labels).score(docs_of({})).collect() == []
