from datetime import date

import pytest

from cohortkit.sources.sql import run_sql
from tests.support import assert_rows_equal

QUERY = "SELECT id FROM {lines} WHERE status IN (:statuses) AND day >= :first_day"


@pytest.fixture
def lines(frame):
    rows = [
        (1, "P", date(2020, 1, 1)),
        (2, "D", date(2020, 1, 1)),
        (3, "P", date(2019, 1, 1)),
        (4, None, None),
    ]
    return frame(rows, "id int, status string, day date")


def test_binds_scalar_and_list_parameters(spark, lines):
    params = {"statuses": ["P", "D"], "first_day": date(2020, 1, 1)}
    assert_rows_equal(run_sql(spark, QUERY, params, lines=lines), [(1,), (2,)])


def test_parameter_binding_prevents_sql_injection(spark, lines):
    params = {"statuses": ["x') OR ('1' = '1"], "first_day": date(2000, 1, 1)}
    assert_rows_equal(run_sql(spark, QUERY, params, lines=lines), [])


def test_rejects_empty_list_parameter(spark, lines):
    with pytest.raises(ValueError, match="empty"):
        run_sql(spark, QUERY, {"statuses": []}, lines=lines)
