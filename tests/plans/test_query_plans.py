"""Tests for physical plan properties that determine whether a job scales to large, skewed tables."""

import re

import pytest

from cohortkit.operators import joins
from cohortkit.plans import claim_review, claims, membership, outreach, quality
from cohortkit.plans.claim_review_sql import UNENROLLED_CLAIMS
from cohortkit.runtime import materialize
from tests.support import assert_matches_sql, physical_plan


def test_span_deduplication_applies_partial_window_limit_before_shuffle(
    spark, data_dir
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        physical_plan(membership.active_members(spark, data_dir)),
    )


@pytest.mark.parametrize("job", [quality.measure_results_by_year])
def test_plan_has_single_shuffle(spark, data_dir, job):
    assert (
        len(re.findall(r"\(\d+\) Exchange", physical_plan(job(spark, data_dir)))) == 1
    )


def test_filter_on_double_column_is_pushed_down(spark, data_dir):
    plan = physical_plan(outreach.pilot_measure_history(spark, data_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(prior_score", plan)


def test_code_list_join_triggers_no_spark_job_during_planning(spark, data_dir):
    sc = spark.sparkContext
    sc.setJobGroup("planning", "building a query")
    claims.procedure_group_visits(spark, data_dir)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("planning")


def test_shuffle_join_scans_claims_once(spark, data_dir, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    assert_matches_sql(
        materialize_spy(claim_review.unenrolled_claims(spark, data_dir)),
        UNENROLLED_CLAIMS,
        data_dir,
    )
    assert "".join(plans).count("claim_lines.parquet") == 1
