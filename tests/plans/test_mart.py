from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest

from cohortkit.functions.dates import Period
from cohortkit.operators import joins
from cohortkit.plans import mart
from cohortkit.plans.mart_sql import MEMBER_FEATURE_MART
from tests.support import assert_matches_sql, assert_rows_equal


def test_resumed_run_matches_sql_and_rerun_is_idempotent(
    spark, odd_dir, workspace, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mart, "attach_features", Mock(side_effect=InterruptedError))
        mart.member_feature_mart(spark, odd_dir, output=workspace.root)
    monkeypatch.setattr(
        mart,
        "claim_features",
        Mock(side_effect=AssertionError("claims were read again")),
    )
    for _ in range(2):
        mart.member_feature_mart(spark, odd_dir, output=workspace.root)
    assert_matches_sql(workspace.read("mart"), MEMBER_FEATURE_MART, odd_dir)


def test_mart_matches_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    assert_matches_sql(
        mart.member_feature_mart(spark, odd_dir), MEMBER_FEATURE_MART, odd_dir
    )


def test_in_period_claims_join_to_every_person_sharing_a_policy(spark, make_tables):
    base_span = {
        "status": "Active",
        "product": "MA",
        "eff_date": date(2019, 1, 1),
        "term_date": date(2019, 3, 31),
    }
    base_line = {"member_id": "007", "status": "P", "paid": Decimal("10.50")}
    input_dir = make_tables(
        enrollment=[
            {
                **base_span,
                "span_id": person_id,
                "person_id": person_id,
                "member_id": member_id,
            }
            for person_id, member_id in enumerate(["007", " *007", "7", None])
        ],
        claim_lines=[
            {**base_line, "line_id": line_id, "service_date": date(year, 1, 5)}
            for line_id, year in [(1, 2019), (1, 2019), (2, 2020)]
        ],
    )
    actual = mart.member_feature_mart(
        spark, input_dir, month=Period.month(2019, 3), period=Period.year(2019)
    )
    expected = [(0, 10.5, -1), (1, 10.5, -1), (2, 0.0, -1), (3, 0.0, -1)]
    assert_rows_equal(
        actual.select("person_id", "medical_cost", "gap_colon_screen"), expected
    )
