import numpy as np
import pytest

from cohortkit.operators.sampling import stratified_folds
from cohortkit.plans import classifiers
from cohortkit.plans.extract import FEATURES, SIMILARITY_FEATURES, load_labelled_records
from tests.brute_force import auc, distance_matrix, standardise_features
from tests.support import assert_rows_equal, to_indexed_pandas, read_report


def test_leaf_probability_equals_training_lapse_rate(
    spark, data_dir, labelled, workspace
):
    predictions = to_indexed_pandas(
        classifiers.decision_tree_lapse(spark, data_dir, output=workspace.root),
        "record_id",
    )
    assert predictions.split.eq("train").equals(labelled.plan_year == 2018)
    labels_by_leaf = predictions[predictions.split == "train"].groupby("leaf").lapsed
    test_df = predictions[predictions.split == "test"]
    assert labels_by_leaf.size().min() >= 50
    assert predictions.probability.tolist() == pytest.approx(
        labels_by_leaf.mean()[predictions.leaf].tolist()
    )
    assert auc(test_df.probability, test_df.lapsed) > 0.6
    accuracy = read_report(workspace, "accuracy").set_index("split").accuracy
    assert accuracy["test"] == pytest.approx(
        (test_df.predicted == test_df.lapsed).mean()
    )
    assert read_report(
        workspace, "feature_importance"
    ).importance.is_monotonic_decreasing


def test_decision_tree_has_single_leaf_with_insufficient_training_data(spark, odd_dir):
    assert (
        classifiers.decision_tree_lapse(spark, odd_dir)
        .select("leaf")
        .distinct()
        .count()
        == 1
    )


def test_forest_predicts_cost_bands_and_rejects_target_leakage(
    spark, data_dir, records
):
    predictions = to_indexed_pandas(
        classifiers.forest_cost_bands(spark, data_dir), "record_id"
    )
    costs = records.medical_cost.dropna()
    test_df = predictions[predictions.split == "test"]
    assert (
        predictions.band.tolist()
        == np.searchsorted(costs.quantile([0.2, 0.4, 0.6, 0.8]), costs).tolist()
    )
    assert predictions.confidence.between(0.2, 1).all()
    assert (test_df.predicted == test_df.band).mean() > 0.45
    with pytest.raises(ValueError, match="total_cost"):
        classifiers.forest_cost_bands(spark, data_dir, features=["age", "total_cost"])


def test_best_network_architecture_scores_out_of_time_test_set(
    spark, data_dir, workspace
):
    predictions = to_indexed_pandas(
        classifiers.neural_lapse_classifier(spark, data_dir, output=workspace.root),
        "record_id",
    )
    architectures = read_report(workspace, "layouts").set_index("layers")
    test_df = predictions[predictions.split == "test"]
    assert set(predictions.layers) == {str(architectures.validation_accuracy.idxmax())}
    assert set(architectures.iterations) <= set(classifiers.NETWORK_ITERATIONS)
    assert auc(test_df.probability, test_df.lapsed) > 0.65


def test_knn_cross_validation_matches_brute_force(spark, data_dir, labelled):
    df = load_labelled_records(spark, data_dir).where("plan_year = 2018")
    folds = to_indexed_pandas(
        df.withColumn("fold", stratified_folds(df, "lapsed", 2, "record_id")),
        "record_id",
    ).fold
    points = labelled[list(SIMILARITY_FEATURES)].fillna(0)
    accuracies = []
    for fold in (0, 1):
        test_ids, train_ids = folds.index[folds == fold], folds.index[folds != fold]
        neighbour_order = distance_matrix(
            points.loc[test_ids].to_numpy(), points.loc[train_ids].to_numpy()
        ).argsort(kind="stable")
        votes = labelled.lapsed[train_ids].to_numpy()[neighbour_order]
        accuracies.append(
            [
                ((votes[:, :k].mean(axis=1) > 0.5) == labelled.lapsed[test_ids]).mean()
                for k in (1, 2, 3, 4)
            ]
        )
    expected = zip(
        (1, 2, 3, 4),
        [len(folds)] * 4,
        np.mean(accuracies, axis=0),
        np.std(accuracies, axis=0),
    )
    assert_rows_equal(
        classifiers.knn_cross_validation(spark, data_dir, max_k=4, folds=2), expected
    )


def test_approximate_neighbours_meets_recall_target(spark, data_dir, records):
    result_df = to_indexed_pandas(
        classifiers.approximate_neighbours(spark, data_dir),
        "record_id",
        "neighbour_rank",
    )
    features = records[list(FEATURES)]
    points = standardise_features(features, features[records.plan_year == 2018])
    queries = points[records.plan_year == 2019]
    candidates = points[records.plan_year == 2018]
    distances = distance_matrix(queries.to_numpy(), candidates.to_numpy())
    neighbour_distances = np.take_along_axis(
        distances,
        candidates.index.get_indexer(result_df.neighbour_id).reshape(len(queries), 5),
        1,
    )
    assert result_df.distance.tolist() == pytest.approx(
        np.sort(neighbour_distances).ravel()
    )
    assert (neighbour_distances <= np.sort(distances)[:, 4:5]).mean() >= 0.9
