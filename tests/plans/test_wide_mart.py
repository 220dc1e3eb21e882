import math

import numpy as np
import pytest

from cohortkit.operators.models import Model
from cohortkit.operators.regression import screen_significance
from cohortkit.plans import wide_mart
from cohortkit.plans.mart_sql import MEMBER_FEATURE_MART
from cohortkit.plans.veterans_sql import PERSON_SOURCES
from cohortkit.sources.workspace import Workspace
from tests.brute_force import auc, least_squares
from tests.support import assert_matches_sql, to_indexed_pandas, connect, read_report


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Return an output directory shared by all jobs so that the mart is built only once."""
    return str(tmp_path_factory.mktemp("wide"))


@pytest.fixture(scope="module")
def mart(spark, data_dir, output):
    return wide_mart.wide_feature_mart(spark, data_dir, output=output)


def test_wide_mart_has_one_row_per_person_and_contains_member_mart(mart, data_dir):
    renamed = mart.withColumnRenamed("all_total_cost", "medical_cost")
    assert_matches_sql(
        renamed.select(connect(data_dir).sql(MEMBER_FEATURE_MART).columns),
        MEMBER_FEATURE_MART,
        data_dir,
    )
    persons = to_indexed_pandas(mart, "person_id")
    assert (
        persons.drop(columns=["member_id", *wide_mart.PERSONAL_FEATURES])
        .notna()
        .all(axis=None)
    )
    for name, flags in wide_mart.ROLL_UPS.items():
        assert (
            persons[name].any()
            and persons[name].eq(persons[list(flags)].eq(1).any(axis=1)).all()
        )


def test_estimates_match_least_squares_on_non_redundant_features(
    spark, data_dir, mart, output
):
    actual = (
        wide_mart.mart_feature_significance(spark, data_dir, output=output)
        .toPandas()
        .set_index("feature")
    )
    persons = (
        mart.toPandas().merge(connect(data_dir).sql(PERSON_SOURCES).df()).fillna(0)
    )
    fitted = actual[~actual.redundant]
    assert actual.index.tolist() == mart.columns[2:] and set(actual.n) == {len(persons)}
    assert actual.redundant["grv_total"] and actual.p_value.isna().equals(
        actual.redundant
    )
    normalised = persons[actual.index] / np.maximum(
        np.linalg.norm(persons[actual.index], axis=0), 1
    )
    assert (
        np.linalg.matrix_rank(normalised, 1e-6)
        == np.linalg.matrix_rank(normalised[fitted.index], 1e-6)
        == len(fitted)
    )
    expected = least_squares(
        persons[fitted.index].to_numpy(float),
        (persons.source == "listed").astype(float),
    )
    assert fitted.coefficient.tolist() == pytest.approx(expected[0], rel=1e-4)
    assert actual.significant.equals(actual.p_value <= 0.05)


def test_later_collinear_feature_is_redundant_and_too_few_rows_are_inconclusive(frame):
    df = frame(
        [(0, x, 2 * x, None if x else 1, x * x % 3) for x in range(9)],
        "a int, b int, c int, d int, y int",
    )
    assert screen_significance(df, "abcd", "y").redundant == {
        "a": True,
        "b": False,
        "c": True,
        "d": False,
    }
    inconclusive = screen_significance(df.where("b < 4"), "abcd", "y")
    assert (
        inconclusive.n,
        set(inconclusive.redundant.values()),
        inconclusive.significant(1.0),
    ) == (4, {None}, [])


def test_revised_model_uses_features_significant_on_training_set(
    spark, data_dir, mart, output
):
    revision = wide_mart.veteran_model_revision(
        spark, data_dir, without=["calls"], trees=4, output=output
    )
    scored = to_indexed_pandas(revision, "person_id")
    workspace = Workspace(spark, output)
    test = scored[scored.split == "test"]
    assert (
        len(test) == math.ceil(3 * len(scored) / 10)
        and auc(test.first_propensity, test.target) > 0.6
    )
    features = [name for name in mart.columns[2:] if name != "calls"]
    train = mart.join(revision.where("split = 'train'"), "person_id")
    revised_model = Model.load(workspace.location(wide_mart.REVISED_MODEL_NAME))
    assert revised_model.features == screen_significance(
        train, features, "target"
    ).significant(0.05)
    assert set(scored.kept_features) == {
        read_report(workspace, "feature_significance").kept.sum()
    }
    assert (
        to_indexed_pandas(revised_model.score(mart), "person_id")
        .score[scored.index]
        .tolist()
        == scored.revised_propensity.tolist()
    )
    assert (
        len(read_report(workspace, "auc")),
        len(read_report(workspace, "test_gains")),
    ) == (4, 20)


def test_rejects_label_as_feature(spark, data_dir):
    with pytest.raises(ValueError, match="must not be features"):
        wide_mart.veteran_model_revision(spark, data_dir, features=["age", "target"])
