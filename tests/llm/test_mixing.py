import pytest
from pyspark.sql import functions as F

from cohortkit.llm.mixing import count_copies, mix_sources, cyclic_source_weights
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(frame):
    docs = frame(
        [(source,) for source in ("b", None, "a10", "Z", "a2", "é", "b")],
        "source string",
    )
    expected = [
        ("Z", 3.0),
        ("a10", 1.0),
        ("a2", 2.0),
        ("b", 3.0),
        ("é", 1.0),
        (None, 2.0),
    ]
    assert_rows_equal(cyclic_source_weights(docs, [3, 1, 2]), expected)


def test_redistributes_budget_from_capped_sources_and_meets_targets(frame):
    sources = ["a"] * 10 + ["b"] * 50 + [None] * 140 + ["unweighted"] * 100
    docs = frame(
        [
            (doc_id, source, 5 + doc_id % 2 * 10)
            for doc_id, source in enumerate(sources)
        ],
        DOC_SIZE_SCHEMA,
    )
    weights = frame(
        [("a", 2.0), ("b", 1.0), (None, 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    copy_counts = count_copies(docs, weights, budget=1.0, size=F.col("size"))
    # Source a's half of the 3,000 budget is capped at 200. Redistribution would give b 1,400,
    # which is capped at 1,000, leaving 1,800 for the null source.
    totals = copy_counts.groupBy("source", "source_size", "target").agg(
        F.abs(F.sum(F.col("copies") * F.col("size")) - F.col("target")) <= 7.5,
        F.min("copies"),
        F.max("copies"),
    )
    expected = [
        ("a", 100, 200.0, 2, 2),
        ("b", 500, 1000.0, 2, 2),
        (None, 1400, 1800.0, 1, 2),
    ]
    expected.append(("unweighted", 1000, 0.0, 0, 0))
    assert_rows_equal(totals, [(*row[:3], True, *row[3:]) for row in expected])
    assert collect_sorted_rows(
        count_copies(docs.repartition(5), weights, size=F.col("size"))
    ) == collect_sorted_rows(copy_counts)


def test_sample_has_fixed_size_and_matches_inclusion_odds(spark, frame):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "if(id % 2 = 0, 1, 9) AS liking"
    )
    copy_counts = count_copies(
        docs,
        frame([("hot", 1.0)], WEIGHT_SCHEMA),
        budget=0.5,
        size=F.lit(1),
        preference=F.col("liking"),
    )
    sample_counts = dict(copy_counts.groupBy("liking").sum("copies").collect())
    # Inclusion odds of 1:3 and 3:1 give an odds ratio of 9.
    assert sum(sample_counts.values()) == 10_000
    assert sample_counts == pytest.approx({1: 2_500, 9: 7_500}, abs=120)


def test_mixing_preserves_values_in_edge_case_rows(frame, writer):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x y", "a"),
        *[(3, "x", "a")] * 2,
        (4, writer.prose(99_000), "b"),
    ]
    docs = with_conflicting_columns(
        frame(rows, "doc_id bigint, text string, source string"),
        "copies",
        "target",
        "weight",
        "draw",
    )
    mixed = mix_sources(docs, cyclic_source_weights(docs, [1]), budget=5.0)
    assert mixed.columns == docs.columns
    assert_rows_equal(mixed, docs.where("source IS NOT NULL").collect() * 2)


def test_empty_input_returns_no_rows(frame):
    docs = frame([], "doc_id bigint, text string, source string")
    assert mix_sources(docs, cyclic_source_weights(docs, [1])).collect() == []
