import math

import numpy as np
import pytest

from cohortkit.operators.aggregate import ALL
from cohortkit.plans import areas, areas_sql, outreach, quality_sql, segments
from cohortkit.plans.extract import FEATURES
from tests.brute_force import (
    best_inertia,
    density_clusters,
    distance_matrix,
    nearest_centroid_agreement,
    standardise_features,
    l2_normalise_rows,
)
from tests.support import (
    assert_rows_equal,
    to_indexed_pandas,
    connect,
    load,
    read_csv_output,
    read_report,
)


@pytest.fixture(scope="module")
def features(records):
    return records[list(FEATURES)].fillna(0)


@pytest.fixture(scope="module")
def ratios(data_dir):
    return (
        connect(data_dir)
        .sql(areas_sql.AREA_RATIOS)
        .df()
        .set_index("zip")
        .drop(columns="population")
        .sort_index()
    )


def squared_centroid_distances(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)


def sign_normalised_components(points):
    components = np.linalg.svd(points - points.mean(), full_matrices=False)[2]
    return np.array(
        [component * np.sign(max(component, key=abs)) for component in components]
    )


def test_segment_map(spark, data_dir, features, workspace):
    actual = to_indexed_pandas(
        segments.member_segment_map(spark, data_dir, output=workspace.root), "record_id"
    )
    points = standardise_features(features)
    mean_costs = features.medical_cost.groupby(actual.segment).mean()
    assert mean_costs.index.tolist() == [0, 1, 2] and mean_costs.is_monotonic_increasing
    assert nearest_centroid_agreement(points, actual.segment) >= 0.98
    assert actual[["pc1", "pc2"]].to_numpy() == pytest.approx(
        points.to_numpy() @ sign_normalised_components(points)[:2].T
    )
    assert sorted(
        read_report(workspace, "segment_profile").medical_cost
    ) == pytest.approx(mean_costs.tolist())


def test_elbow_curve(spark, data_dir, features):
    curve = to_indexed_pandas(segments.elbow_curve(spark, data_dir), "k")
    points = l2_normalise_rows(features)
    assert curve.inertia[1] == pytest.approx(
        ((points - points.mean()) ** 2).to_numpy().sum()
    )
    assert (curve.mean_distance**2 <= curve.inertia / curve.records).all()
    assert all(
        curve.inertia[k] <= 1.2 * best_inertia(points.to_numpy(), k)
        for k in range(2, 10)
    )


def test_segments_are_stable_in_validation_sample(spark, data_dir, features):
    actual = to_indexed_pandas(segments.segment_stability(spark, data_dir), "record_id")
    is_development = actual["sample"] == "development"
    assert (~is_development).sum() == math.ceil(142 * len(actual) / 379)
    assert (
        nearest_centroid_agreement(
            standardise_features(features[is_development]), actual.segment
        )
        >= 0.98
    )
    assert (
        features.medical_cost[is_development]
        .groupby(actual.segment)
        .mean()
        .is_monotonic_increasing
    )
    proportions = (
        actual.groupby("sample")
        .segment.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    assert (
        proportions.shape == (2, 5)
        and (proportions.max() - proportions.min()).max() < 0.1
    )


def test_principal_components(spark, data_dir, features):
    actual = segments.principal_components(spark, data_dir).toPandas()
    points = ((features - features.min()) / (features.max() - features.min())).fillna(0)
    loadings = actual.pivot(index="component", columns="feature", values="loading")
    components = sign_normalised_components(points)[:20]
    assert loadings[list(FEATURES)].to_numpy() == pytest.approx(components, abs=2e-6)
    variance_ratios = (points @ components.T).var() / points.var().sum()
    assert actual.groupby("component").variance_share.first().tolist() == pytest.approx(
        variance_ratios.tolist()
    )


def test_hierarchy_levels_are_nested_and_reduce_inertia(spark, data_dir, features):
    actual = to_indexed_pandas(
        segments.hierarchical_segments(spark, data_dir), "record_id"
    )
    points = standardise_features(features)
    assert [actual[level].unique().tolist() for level in actual] == [
        list(range(k)) for k in (2, 4, 8)
    ]
    assert (
        len(actual.drop_duplicates()) == 8
        and len(actual.drop_duplicates(["of_2", "of_4"])) == 4
    )
    inertias = [
        squared_centroid_distances(points, actual[level]).sum() for level in actual
    ]
    assert (
        1.02 * best_inertia(points.to_numpy(), 2)
        >= inertias[0]
        > inertias[1]
        > inertias[2]
    )


def test_density_clusters(spark, data_dir, records):
    points = records[["risk_score", "cost_trend"]].dropna()
    clusters = (
        density_clusters(points.index.to_numpy(), points.to_numpy(), 0.05, min_samples)
        for min_samples in (2, 120)
    )
    assert_rows_equal(
        segments.density_clusters(spark, data_dir),
        [row for rows in clusters for row in rows],
    )


def test_area_segmentation_assigns_segments_and_writes_all_persons(
    spark, data_dir, ratios, workspace
):
    actual = to_indexed_pandas(
        areas.area_segmentation(spark, data_dir, output=workspace.root), "zip"
    )
    spans = load(data_dir, "enrollment").sort_values(
        ["eff_date", "span_id"], na_position="first"
    )
    latest_zips = (
        spans.drop_duplicates("person_id", keep="last").zip.str[:5].str.zfill(5)
    )
    assert (
        actual.persons.to_dict()
        == latest_zips[latest_zips.isin(ratios.index)].value_counts().to_dict()
    )
    points = standardise_features(ratios.loc[actual.index])
    assert actual.segment.unique().tolist() == [0, 1, 2, 3, 4]
    assert nearest_centroid_agreement(points, actual.segment) >= 0.98
    assert actual.distance.tolist() == pytest.approx(
        np.sqrt(squared_centroid_distances(points, actual.segment)).tolist()
    )
    persons = workspace.read("person_segments").toPandas()
    assert (len(persons), persons.segment.count()) == (
        len(latest_zips),
        actual.persons.sum(),
    )
    assert read_report(workspace, "census_coverage").match_rate.item() == pytest.approx(
        len(actual) / latest_zips.nunique()
    )


def test_area_segments_are_fitted_only_on_development_sample(
    spark, data_dir, ratios, workspace
):
    actual = to_indexed_pandas(
        areas.area_segment_validation(spark, data_dir, max_k=3, output=workspace.root),
        "zip",
    )
    development_zips = actual.index[actual["sample"] == "development"]
    assert len(actual) - len(development_zips) == math.ceil(142 * len(actual) / 379)
    points = standardise_features(
        ratios.loc[actual.index], ratios.loc[development_zips]
    )
    centroids = points.loc[development_zips].groupby(actual.segment).mean()
    distances = distance_matrix(points.to_numpy(), centroids.to_numpy())
    assert centroids.high_earner_ratio.is_monotonic_increasing and len(centroids) == 5
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert actual.distance.tolist() == pytest.approx(distances.min(axis=1), abs=0.01)
    normalised = l2_normalise_rows(ratios.loc[development_zips].fillna(0))
    assert actual.distortion_1.unique() == pytest.approx(
        [np.linalg.norm(normalised - normalised.mean(), axis=1).mean()]
    )
    assert (
        read_report(workspace, "elbow_curve")
        .sort_values("k")
        .mean_distance.is_monotonic_decreasing
    )
    assert len(read_report(workspace, "sample_comparison")) == 5 * 10


def test_outreach_ranks_top_scores_in_target_member_and_area_segment(
    spark, data_dir, records, features, workspace
):
    actual = to_indexed_pandas(
        outreach.segment_outreach_list(spark, data_dir, size=10, output=workspace.root),
        "record_id",
    )
    assert actual.index.equals(
        records.query("plan_year == 2020 and age >= 65 and prior_score >= 0.19").index
    )
    assert (
        nearest_centroid_agreement(
            l2_normalise_rows(features.loc[actual.index]), actual.member_segment
        )
        >= 0.98
    )
    assert (
        features.medical_cost.groupby(actual.member_segment)
        .mean()
        .is_monotonic_increasing
    )
    top_ids = (
        actual.query("member_segment == 0 and area_segment == 0")
        .prior_score.nlargest(10)
        .index.tolist()
    )
    assert actual.outreach_rank.dropna().sort_values().index.tolist() == top_ids
    assert read_csv_output(workspace, "outreach_list").record_id.tolist() == top_ids


def test_gap_rates_are_grouped_by_outreach_list_segments(spark, data_dir):
    outreach_list = to_indexed_pandas(
        outreach.segment_outreach_list(spark, data_dir), "record_id"
    )
    segment_by_person = (
        outreach_list.groupby("person_id").member_segment.last().astype(str)
    )
    compliance = (
        connect(data_dir)
        .sql(quality_sql.MEASURE_COMPLIANCE)
        .df()
        .set_index("person_id")
    )
    expected = (
        compliance.assign(colon_gaps=compliance.gap_colon_screen == 1)
        .groupby(segment_by_person)
        .sum()
    )
    expected.loc[ALL] = expected.sum()
    actual = to_indexed_pandas(
        outreach.segment_care_gaps(spark, data_dir), "measure_name", "member_segment"
    )
    assert actual.gap_rate[ALL].to_dict() == pytest.approx(
        (expected.gaps / expected.eligible).to_dict()
    )
    assert actual.gaps["colon_screen"].to_dict() == expected.colon_gaps.to_dict()


def test_area_segments_are_ordered_by_ascending_high_earner_ratio(
    spark, data_dir, ratios
):
    actual = to_indexed_pandas(
        areas.income_segments(spark, data_dir), "zip"
    ).area_segment
    imputed = ratios.fillna(ratios.mean())
    assert nearest_centroid_agreement(l2_normalise_rows(imputed), actual) >= 0.98
    assert imputed.high_earner_ratio.groupby(actual).mean().is_monotonic_increasing
