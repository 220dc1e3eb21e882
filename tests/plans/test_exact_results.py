"""Jobs with exact results must match their reference SQL on both typical and edge-case tables."""

import pytest

from cohortkit.plans import (
    claims,
    classifiers,
    lapse_scores,
    mart,
    profiling,
    quality,
    screening,
    segments,
)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (lapse_scores.classification_report, 4),
        (profiling.correlation_matrix, 576),
        (screening.prune_correlated, 24),
        (classifiers.knn_accuracy_by_k, 20),
        (segments.nearest_centroid_assignment, 0),
        (mart.member_feature_mart, 0),
    ],
)
def test_reports_return_expected_row_count_on_empty_tables(
    spark, make_tables, job, rows
):
    assert job(spark, make_tables()).count() == rows
