import pytest

from cohortkit.plans import outcomes, outcomes_sql
from cohortkit.plans.extract import OUTCOME_WEIGHTS
from cohortkit.sources.tables import read_table
from tests.brute_force import auc, compute_vif, least_squares, fit_logistic_newton
from tests.support import assert_matches_sql, to_indexed_pandas, connect, read_report

NUM_TREES = 3


@pytest.fixture(scope="module")
def panel(data_dir, records):
    """Return the benefit change panel with its composite score and label."""
    df = (
        connect(data_dir)
        .sql(outcomes_sql.BENEFIT_CHANGE_PANEL)
        .df()
        .set_index("record_id")
        .join(records)
    )
    score = sum(weight * (df[name] == 1) for name, weight in OUTCOME_WEIGHTS.items())
    return df.assign(
        score=score, label=(score > score.median()).astype(int)
    ).sort_index()


def min_max_scale(df):
    values = df[list(outcomes.CANDIDATE_FEATURES)].fillna(0)
    return ((values - values.min()) / (values.max() - values.min())).fillna(0)


def assert_estimates(selected, df, label_col):
    weights, _ = fit_logistic_newton(
        min_max_scale(df)[selected.index].to_numpy(),
        df[label_col],
        [0.0] * len(selected),
    )
    assert selected.coefficient.tolist() == pytest.approx(weights)
    assert selected.importance.sum() == pytest.approx(1)


def test_panel_from_yearly_extracts_matches_sql(
    spark, data_dir, records, panel, workspace
):
    changes = read_table(spark, data_dir, "plan_changes")
    missing_cols = {2018: "dental_change", 2019: "hearing_change"}
    extracts = {
        year: changes.where(f"plan_year = {year}").drop("plan_year", name)
        for year, name in missing_cols.items()
    }
    actual = outcomes.benefit_change_panel(
        spark, data_dir, extracts=extracts, output=workspace.root
    )
    assert_matches_sql(actual, outcomes_sql.BENEFIT_CHANGE_PANEL, data_dir)
    funnel = read_report(workspace, "panel_funnel").records_left
    assert funnel.is_monotonic_decreasing and (funnel.max(), funnel.min()) == (
        len(records),
        len(panel),
    )
    assert {*outcomes.CANDIDATE_FEATURES, *OUTCOME_WEIGHTS} <= set(
        workspace.read("panel").columns
    )


def test_discovery_drops_collinear_features_and_selects_twenty(
    spark, data_dir, panel, workspace
):
    actual = to_indexed_pandas(
        outcomes.composite_driver_discovery(
            spark, data_dir, trees=NUM_TREES, output=workspace.root
        ),
        "feature",
    )
    non_constant = actual.drop("issued")
    selected = actual[actual.status == "kept"]
    assert non_constant.first_vif.tolist() == pytest.approx(
        [compute_vif(min_max_scale(panel), x, True) for x in non_constant.index]
    )
    ranks = actual.first_vif[actual.first_vif > 20].rank()
    assert set(actual.index[actual.status == "cut"]) == {
        "issued",
        *ranks.index[ranks >= ranks.quantile(0.45)],
    }
    assert len(selected) == actual.importance.count() == actual.p_value.count() == 20
    assert_estimates(selected, panel, "label")
    significant = selected[selected.p_value <= 0.05].sort_values("coefficient")
    assert (
        read_report(workspace, "significant_features").feature.tolist()
        == significant.index.tolist()
    )
    assert (
        read_report(workspace, "composite_labels").set_index("label").records[1]
        == panel.label.sum()
    )


def test_elimination_rounds_are_numbered_consecutively(spark, data_dir, panel):
    actual = to_indexed_pandas(
        outcomes.select_by_significance(spark, data_dir, trees=NUM_TREES), "feature"
    )
    selected = actual[actual.status == "kept"]
    rounds = set(actual.drop_round.dropna())
    assert actual.drop_round.notna().equals(actual.status == "dropped")
    assert rounds == set(range(1, len(rounds) + 1)) and 0 < len(selected) <= 20
    assert_estimates(selected, panel, "label")


def test_driver_analysis_fits_on_records_with_non_null_outcome(
    spark, data_dir, panel, workspace
):
    kwargs = {"outcomes": ["outcome_2"], "trees": NUM_TREES, "output": workspace.root}
    actual = outcomes.outcome_driver_analysis(spark, data_dir, **kwargs)
    selected = to_indexed_pandas(actual.where("kept"), "feature")
    rows = panel.dropna(subset=["outcome_2"])
    assert (actual.count(), len(selected)) == (28, 20)
    assert_estimates(selected, rows, "outcome_2")
    linear_coefs = (
        read_report(workspace, "outcome_coefficients")
        .set_index("feature")
        .linear_coefficient
    )
    assert linear_coefs.tolist() == pytest.approx(
        least_squares(
            min_max_scale(rows)[linear_coefs.index].to_numpy(), rows.outcome_2
        )[0]
    )


def test_out_of_fold_predictions_are_better_than_chance(
    spark, data_dir, panel, workspace
):
    actual = to_indexed_pandas(
        outcomes.driver_cross_validation(
            spark, data_dir, trees=NUM_TREES, output=workspace.root
        ),
        "record_id",
    )
    assert actual.label.eq(panel.label).all()
    fold_sizes = actual.groupby(["label", "fold"]).size().groupby("label")
    assert (fold_sizes.max() - fold_sizes.min()).max() <= 1
    assert auc(actual.probability, actual.label) > 0.6
    fold_aucs = [
        auc(rows.probability, rows.label) for _, rows in actual.groupby("fold")
    ]
    assert read_report(workspace, "auc_summary").mean_auc.item() == pytest.approx(
        sum(fold_aucs) / 5
    )
    assert (
        len(read_report(workspace, "mean_roc")),
        len(read_report(workspace, "classification")),
    ) == (100, 4)


def test_outcome_study_runs_end_to_end_on_balanced_classes(
    spark, data_dir, panel, workspace
):
    kwargs = {
        "features": ["pcp_visits", "refills"],
        "attributes": ["gender", "market"],
        "keep": 2,
        "trees": NUM_TREES,
    }
    study = outcomes.balanced_outcome_study(
        spark, data_dir, upper=0.75, lower=0.25, output=workspace.root, **kwargs
    )
    actual, low, high = to_indexed_pandas(study, "feature"), *panel.score.quantile(
        [0.25, 0.75]
    )
    assert (
        set(actual.index) == {"pcp_visits", "refills", "gender_M"}
        and (actual.status == "kept").sum() == 2
    )
    minority_count = min((panel.score > high).sum(), (panel.score <= low).sum())
    assert (
        read_report(workspace, "classification").support.tolist()[:2]
        == [minority_count] * 2
    )


@pytest.mark.parametrize(
    "job", [outcomes.composite_driver_discovery, outcomes.outcome_driver_analysis]
)
def test_rejects_outcome_as_candidate_feature(spark, data_dir, job):
    with pytest.raises(ValueError, match="outcome_5"):
        job(spark, data_dir, features=["age", "outcome_5"])
