"""Tests for the output files that reporting jobs write in addition to the DataFrame they return."""

from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest

from cohortkit.functions.dates import Period
from cohortkit.operators.quantiles import QUARTILES
from cohortkit.plans import claim_review, lapse_scores, quality
from tests.support import (
    assert_rows_equal,
    to_indexed_pandas,
    load,
    read_csv_output,
    read_report,
)


def test_writes_member_list_and_county_summary_per_market(spark, data_dir, workspace):
    delivered = lapse_scores.lapse_score_delivery(
        spark, data_dir, output=workspace.root
    ).toPandas()
    lapse_scores.county_risk_summary(spark, data_dir, output=workspace.root)
    for market, rows in delivered.groupby("market"):
        written = read_csv_output(
            workspace, "market_lists", f"market_folder={market}", dtype=str
        )
        assert list(written) == list(lapse_scores.DISPLAY_NAMES.values())
        assert sorted(written["Member ID"]) == sorted(rows.member_id)
        assert (
            len(
                read_csv_output(
                    workspace, "county_summaries", f"market_folder={market}"
                )
            )
            == rows.county.nunique()
        )
    post_match_counts = (
        read_report(workspace, "matching").set_index("matching").loc["after"]
    )
    assert post_match_counts.tolist() == [len(delivered), delivered.member_id.nunique()]


def test_backtest_writes_matched_records(spark, data_dir, workspace):
    gains = lapse_scores.score_backtest(
        spark, data_dir, output=workspace.root
    ).toPandas()
    matched = (
        workspace.read("matched_records").select("decile", "band", "outcome").toPandas()
    )
    assert (len(matched), matched.outcome.sum()) == (
        gains.population.sum(),
        gains.ones.sum(),
    )


def test_writes_scorecard_and_star_rating_editions(spark, data_dir, workspace):
    scorecard = quality.measure_scorecard(
        spark, data_dir, dashboard_years=[2022], output=workspace.root
    )
    assert (
        read_csv_output(workspace, "scorecard").dashboard_year.tolist()
        == [2022] * scorecard.count()
    )
    ratings = quality.contract_star_ratings(spark, data_dir, output=workspace.root)
    for edition, count in ratings.groupBy("edition").count().collect():
        assert (
            len(read_csv_output(workspace, "star_ratings", f"edition={edition}"))
            == count
        )


def test_claim_extract_resumes_only_for_same_members(
    spark, frame, make_tables, workspace, monkeypatch
):
    lines = [
        {
            "line_id": line_id,
            "member_id": member_id,
            "status": status,
            "service_date": date(2019, 5, 1),
        }
        for line_id, member_id, status in [
            (1, "01", "D"),
            (1, "01", "D"),
            (2, "01", "P"),
            (3, "02", "O"),
        ]
    ]
    input_dir = make_tables(claim_lines=lines)

    def run_extract(*member_ids):
        kwargs = {
            "period": Period.year(2019),
            "statuses": ["D", "O"],
            "output": workspace.root,
        }
        members = frame(zip(member_ids), "member_id string")
        return claim_review.cohort_claim_extract(
            spark, input_dir, members=members, **kwargs
        ).select("line_id")

    assert_rows_equal(run_extract("01", "*01"), [(1,)])
    assert_rows_equal(run_extract("02"), [(3,)])
    monkeypatch.setattr(
        claim_review, "run_sql", Mock(side_effect=AssertionError("extracted again"))
    )
    assert_rows_equal(run_extract("01"), [(1,)])


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approximate_profile_is_within_tolerance_of_exact_values(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    actual = to_indexed_pandas(
        claim_review.approximate_claim_profile(spark, input_dir), "service_month"
    )
    lines = load(input_dir, "claim_lines").dropna(subset=["service_date"])
    lines_by_month = lines.groupby(
        lines.service_date.map(lambda day: day.replace(day=1))
    )
    assert actual.lines.to_dict() == lines_by_month.size().to_dict()
    for month, rows in lines_by_month:
        assert actual.members[month] == pytest.approx(
            rows.member_id.nunique(), rel=0.05, abs=2
        )
        assert actual.claims[month] == pytest.approx(
            rows.claim_id.nunique(), rel=0.05, abs=2
        )
        amounts = np.sort(rows.paid.dropna().astype(float))
        for name, probability in QUARTILES.items():
            ranks = np.flatnonzero(amounts == actual[name][month]) + 1
            assert (
                np.abs(ranks - probability * len(amounts)).min()
                <= 0.01 * len(amounts) + 1
            )
