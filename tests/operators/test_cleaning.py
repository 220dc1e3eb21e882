import pytest
from pyspark.sql.types import NumericType

from cohortkit.operators import cleaning
from cohortkit.operators.checks import DataCheckError, check_table, check_no_leakage


@pytest.fixture
def table(frame):
    return frame(
        [(1, "a", None), (1, None, 2)],
        "`Member ID` int, `Plan/Type` string, `gap.1` int",
    )


def test_project_by_name_and_position(table):
    assert cleaning.project(
        table, [2, "Member ID"], rename={"gap.1": "gap"}
    ).columns == ["gap", "Member ID"]
    assert cleaning.project(table, drop=[0, "gap.1"]).columns == ["Plan/Type"]
    with pytest.raises(ValueError, match="misspelt"):
        cleaning.project(table, drop=["misspelt"])


def test_select_columns_by_type_and_pattern(table):
    assert cleaning.select_columns(table, NumericType) == ["Member ID", "gap.1"]
    assert cleaning.select_columns(table, pattern=r"^gap") == ["gap.1"]


def test_normalizes_column_names_and_rejects_collisions(table):
    assert cleaning.normalize_names(table, "upper").columns == [
        "MEMBER_ID",
        "PLAN_TYPE",
        "GAP_1",
    ]
    with pytest.raises(ValueError, match="collide"):
        cleaning.normalized_names(["Copd", "COPD"])


def test_check_table_reports_all_constraint_violations(table):
    check_table(table, not_null=["Member ID"], allowed={"gap.1": [2, None]})
    with pytest.raises(
        DataCheckError,
        match="Plan/Type is null.*gap.1 is not one of.*Member ID is null or repeated",
    ):
        check_table(
            table, key="Member ID", not_null=["Plan/Type"], allowed={"gap.1": [2]}
        )


def test_leakage_check_is_case_insensitive():
    with pytest.raises(ValueError, match="Lapsed"):
        check_no_leakage(["age", "Lapsed"], ["lapsed"])
