import math
from pathlib import Path

import pytest

from cohortkit.operators.models import ForestModel, Model
from cohortkit.plans import care
from tests.brute_force import auc
from tests.support import to_indexed_pandas, read_csv_output, read_report


def test_work_lists_are_partitioned_by_contract_and_overwritten_on_rerun(
    spark, make_tables, workspace
):
    # Owner names are fictional test data.
    entries = [
        ("H1", "Ann", 0.5),
        ("H1", None, 0.9),
        ("H1", "Ann", None),
        ("H1", "Ann", 0.5),
        ("H2", "Bo", 0.1),
    ]
    roster = [
        {
            "row_no": i,
            "person_id": i,
            "contract": contract,
            "owner": owner,
            "high_priority": 0,
            "urgency": urgency,
        }
        for i, (contract, owner, urgency) in enumerate(entries)
    ]
    care.care_gap_work_lists(
        spark, make_tables(care_roster=roster), top=2, output=workspace.root
    )
    expected = {
        "full": [2, 1, 3, 0],
        "top_2": [2, 1],
        "owner_Ann": [2, 3, 0],
        "owner_UnAssigned": [1],
    }
    for name, person_ids in expected.items():
        work_list = read_csv_output(
            workspace, "work_lists", f"contract_folder=H1/list={name}"
        )
        assert work_list.person_id.tolist() == person_ids
        assert not {"high_priority", "urgency"} & set(work_list)
    unassigned = read_report(workspace, "unassigned_members").set_index("contract")
    assert unassigned.without_owner.to_dict() == {"H1": 1, "H2": 0}

    care.care_gap_work_lists(
        spark, make_tables(care_roster=roster[-1:]), output=workspace.root
    )
    assert [
        path.name for path in Path(workspace.location("work_lists")).glob("contract*")
    ] == ["contract_folder=H2"]


def test_grid_search_saves_forest_with_lowest_error(spark, data_dir, workspace):
    max_features = max(care.FULL_GRID["features_per_split"])
    grid = {
        "features_per_split": (1, max_features),
        "node_size": (9,),
        "row_share": (0.55,),
    }
    result_df = care.assessment_forest_model(
        spark, data_dir, grid=grid, trees=20, trial_trees=15, output=workspace.root
    )
    predictions = to_indexed_pandas(result_df, "person_id")
    mart = read_csv_output(workspace, "assessment_mart").dropna(subset=["missed"])
    for _, class_df in predictions.groupby("missed"):
        assert (class_df.split == "train").sum() == math.ceil(4 * len(class_df) / 5)
    test_df = predictions[predictions.split == "test"]
    grid_results = read_report(workspace, "forest_settings")
    assert (
        predictions.risk.between(0, 1).all()
        and auc(test_df.risk, test_df.missed) > 0.65
    )
    assert (
        grid_results.squared_error[grid_results.best].tolist()
        == [grid_results.squared_error.min()]
        and len(grid_results) == 2
    )
    loaded_model = Model.load(workspace.location("assessment_model"))
    assert (
        read_report(workspace, "model_sizes").trees.tolist()
        == [15, 15, loaded_model.size.trees]
        == [15, 15, 20]
    )
    input_df = spark.createDataFrame(mart[["person_id", *loaded_model.features]])
    assert to_indexed_pandas(
        loaded_model.score(input_df), "person_id"
    ).score.tolist() == pytest.approx(predictions.risk.tolist())


def test_large_forest_meets_auc_threshold_and_reproduces_scores_after_reload(
    spark, data_dir, workspace, monkeypatch
):
    monkeypatch.setattr("cohortkit.operators.models.MAX_MLLIB_NODES", 0)
    grid = {"features_per_split": ("all",), "node_size": (9,), "row_share": (0.55,)}
    predictions = to_indexed_pandas(
        care.assessment_forest_model(spark, data_dir, grid=grid, output=workspace.root),
        "person_id",
    )
    test_df = predictions[predictions.split == "test"]
    loaded_model = Model.load(workspace.location("assessment_model"))
    assert (
        predictions.risk.between(0, 1).all()
        and auc(test_df.risk, test_df.missed) > 0.65
    )
    assert isinstance(loaded_model, ForestModel) and loaded_model.size.trees == 500
    mart = read_csv_output(workspace, "assessment_mart").dropna(subset=["missed"])
    input_df = spark.createDataFrame(mart[["person_id", *loaded_model.features]])
    assert to_indexed_pandas(
        loaded_model.score(input_df), "person_id"
    ).score.tolist() == pytest.approx(predictions.risk.tolist())
