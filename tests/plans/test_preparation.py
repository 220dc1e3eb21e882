import math

import pytest

from cohortkit.operators.imputation import impute
from cohortkit.operators.scaling import Scaler
from cohortkit.plans import preparation
from cohortkit.plans.extract import SIMILARITY_FEATURES, all_records
from tests.support import to_indexed_pandas, read_report


def test_holdouts_and_folds_have_exact_sizes(spark, data_dir, labelled, workspace):
    splits = to_indexed_pandas(
        preparation.holdout_and_folds(spark, data_dir, output=workspace.root),
        "record_id",
    )
    assert splits.index.equals(labelled.index)
    assert (splits.plain_split == "test").sum() == math.ceil(3 * len(splits) / 10)
    for _, rows in splits.groupby("lapsed"):
        assert (rows.stratified_split == "test").sum() == math.ceil(3 * len(rows) / 10)
        assert set(rows.fold.value_counts()) <= {len(rows) // 5, len(rows) // 5 + 1}
    assert read_report(workspace, "class_shares").records.sum() == 3 * len(splits)


def test_rebalanced_samples_have_exact_sizes(spark, data_dir, labelled):
    samples = preparation.class_rebalancing(
        spark, data_dir, sample_size=1_000, class_cap=500
    )
    sizes = to_indexed_pandas(samples, "record_id").groupby("lapsed").sum()
    minority_count = labelled.lapsed.sum()
    assert sizes.in_sample.sum() == 1_000
    assert sizes.in_balanced.tolist() == [minority_count, minority_count]
    assert sizes.in_capped.tolist() == [500, minority_count]
    assert sizes.in_undersampled.tolist() == [20 * minority_count // 7, minority_count]


def test_synthetic_records_are_interpolated_from_five_nearest_neighbours(
    spark, data_dir, labelled
):
    synthetic = to_indexed_pandas(
        preparation.minority_oversampling(spark, data_dir), "synthetic_no"
    )
    minority = labelled.loc[labelled.lapsed == 1, list(SIMILARITY_FEATURES)].fillna(0)
    assert synthetic.index.tolist() == list(
        range(1, 3 * (len(labelled) - len(minority)) // 10 - len(minority) + 1)
    )
    for row in synthetic.itertuples():
        deltas = (minority - minority.loc[row.base_id]).drop(row.base_id)
        assert (
            row.neighbour_id
            in (deltas**2).sum(axis=1).sort_values(kind="stable").index[:5]
        )
        assert row.age == pytest.approx(
            minority.age[row.base_id] + row.fraction * deltas.age[row.neighbour_id]
        )


def test_fitted_parameters_are_saved_for_reuse(
    spark, data_dir, odd_dir, records, workspace
):
    for job in (
        preparation.impute_missing,
        preparation.scale_features,
        preparation.encode_categories,
    ):
        job(spark, data_dir, output=workspace.root)
    assert (
        impute(all_records(spark, odd_dir), workspace.read("fill_values"))
        .where("gender IS NULL")
        .isEmpty()
    )
    training_age = records.age[records.plan_year == 2018].fillna(0)
    assert Scaler.from_table(workspace.read("scaler")).stats[
        "age"
    ].mean == pytest.approx(training_age.mean())
    indicators = to_indexed_pandas(workspace.read("indicators"), "record_id")
    assert (
        len(indicators.columns) == 5
        and indicators.gender_M.eq(records.gender == "M").all()
    )
    assert (
        workspace.read("levels").count()
        == records[list(preparation.COLUMNS_TO_ENCODE)].nunique().sum()
    )
