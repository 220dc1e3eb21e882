import numpy as np
import pytest

from cohortkit.operators import sampling
from cohortkit.operators.oversampling import smote
from tests.support import collect_sorted_rows


@pytest.fixture
def records(spark):
    """Return 9,000 records, with the first 1,000 in the minority class."""
    return spark.range(9_000).selectExpr("id", "int(id < 1000) AS label")


def counts(df, *columns):
    return {tuple(row[:-1]): row[-1] for row in df.groupBy(*columns).count().collect()}


@pytest.mark.parametrize(
    ("n", "expected"), [(0, 0), (1, 1), (4_321, 4_321), (20_000, 9_000)]
)
def test_sample_size_is_exact(records, n, expected):
    assert records.where(sampling.sample_n(records, n, "id")).count() == expected


def test_sample_size_is_exact_for_large_input(spark):
    df = spark.range(3_000_000)
    assert df.where(sampling.sample_n(df, 1_234_567, "id")).count() == 1_234_567


def test_sample_is_uniform_and_depends_on_seed_not_row_order(records):
    def sample_ids(df, seed):
        return [
            row[0]
            for row in collect_sorted_rows(
                df.where(sampling.sample_n(df, 3_000, "id", seed))
            )
        ]

    selected_ids = sample_ids(records, 1)
    assert (
        selected_ids == sample_ids(records.repartition(5), 1) != sample_ids(records, 2)
    )
    assert np.histogram(selected_ids, 3, (0, 9_000))[0] == pytest.approx(
        [1_000] * 3, abs=100
    )


def test_sample_raises_when_duplicate_keys_prevent_exact_size(spark):
    with pytest.raises(ValueError, match="unique key"):
        sampling.sample_n(spark.range(10).selectExpr("1 AS id"), 5, "id")


@pytest.mark.parametrize(("size", "held_out"), [(10, 3), (11, 4)])
def test_holdout_size_rounds_up_only_when_fractional(spark, size, held_out):
    df = spark.range(size)
    assert counts(df, sampling.split_holdout(df, 0.3, "id")) == {
        ("test",): held_out,
        ("train",): size - held_out,
    }


def test_stratified_splits_and_folds_preserve_class_proportions(records):
    split_counts = counts(
        records, "label", sampling.split_stratified(records, "label", 0.3, "id")
    )
    assert split_counts == {
        (1, "test"): 300,
        (1, "train"): 700,
        (0, "test"): 2_400,
        (0, "train"): 5_600,
    }
    fold_counts = counts(
        records, "label", sampling.stratified_folds(records, "label", 7, "id")
    )
    assert {fold_counts[1, fold] for fold in range(7)} == {142, 143}
    assert {fold_counts[0, fold] for fold in range(7)} == {1_142, 1_143}


def test_classes_are_downsampled_to_exact_sizes(records):
    def get_class_sizes(condition):
        return sampling.class_sizes(records.where(condition), "label")

    assert get_class_sizes(sampling.balance_classes(records, "label", "id")) == {
        0: 1_000,
        1: 1_000,
    }
    assert get_class_sizes(
        sampling.balance_classes(records, "label", "id", per_class=5_000)
    ) == {0: 5_000, 1: 1_000}
    assert get_class_sizes(sampling.undersample(records, "label", "id")) == {
        0: 2_857,
        1: 1_000,
    }


def test_balance_classes_selects_no_rows_when_a_class_is_missing(records):
    majority_df = records.where("label = 0")
    assert majority_df.where(
        sampling.balance_classes(majority_df, "label", "id")
    ).isEmpty()


def test_smote_interpolates_between_minority_neighbours(frame):
    points = np.random.default_rng(5).integers(0, 6, (60, 2)).astype(float)
    points[:20] = 0
    minority_rows = [(i, x or None, y, 1) for i, (x, y) in enumerate(points.tolist())]
    df = frame(
        minority_rows + [(i, 1.0, 1.0, 0) for i in range(60, 1_060)],
        "id int, x double, y double, label int",
    )
    synthetic_rows = collect_sorted_rows(smote(df, "id", ["x", "y"], "label"))
    assert [row[0] for row in synthetic_rows] == list(range(1, 241))
    assert synthetic_rows == collect_sorted_rows(
        smote(df.repartition(4), "id", ["x", "y"], "label")
    )
    for _, base, neighbour, fraction, x, y, label in synthetic_rows:
        nearest = np.argsort(((points - points[base]) ** 2).sum(axis=1), kind="stable")
        assert neighbour in nearest[nearest != base][:5]
        assert 0 <= fraction < 1 and label == 1
        assert (x, y) == pytest.approx(
            points[base] + fraction * (points[neighbour] - points[base])
        )


@pytest.mark.parametrize("minority", [0, 1, 40])
def test_smote_returns_no_rows_when_minority_is_too_small_or_meets_target(
    spark, minority
):
    df = spark.range(100).selectExpr("id", "id AS x", f"int(id < {minority}) AS label")
    assert smote(df, "id", ["x"], "label").isEmpty()
