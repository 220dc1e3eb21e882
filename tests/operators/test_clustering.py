import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import clustering
from cohortkit.operators.pca import fit_pca
from tests.support import assert_rows_equal

COORDINATE_COLUMNS = ["x", "y"]


@pytest.fixture(scope="module")
def blobs():
    """Return four compact clusters of unequal size, arranged in two well-separated pairs."""
    true_labels = np.repeat(range(4), [200, 100, 60, 40])
    centroids = np.array([[0, 0], [10, 2], [100, 50], [110, 45]])
    points = centroids[true_labels] + np.random.default_rng(10).normal(size=(400, 2))
    return pd.DataFrame(points, columns=COORDINATE_COLUMNS).assign(
        id=range(400), planted=true_labels
    )


def test_kmeans_recovers_true_clusters(spark, blobs):
    df = spark.createDataFrame(blobs)
    centroids = clustering.kmeans(df, COORDINATE_COLUMNS, 4).numbered_by(df, F.avg("x"))
    assert centroids.assign(df).where("segment <> planted").isEmpty()
    assert_rows_equal(
        centroids.to_table(spark),
        blobs.groupby("planted")[COORDINATE_COLUMNS].mean().itertuples(),
    )


def test_kmeans_raises_when_not_converged(spark, blobs, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 2)
    with pytest.raises(clustering.NotConverged):
        clustering.kmeans(
            spark.createDataFrame(blobs), COORDINATE_COLUMNS, 12, restarts=1
        )


@pytest.mark.parametrize(("others", "clusters"), [(0, 1), (1, 2), (4, 3)])
def test_kmeans_has_no_empty_clusters_when_most_rows_are_duplicates(
    frame, others, clusters
):
    features = [f"x{i}" for i in range(30)]
    rows = [(9.0,) * 29 + (None,)] * 300 + [(x + 1.0,) * 30 for x in range(others)]
    df = frame(rows, ", ".join(f"{name} double" for name in features))
    centroids = clustering.kmeans(df, features, 3)
    assert (
        len(centroids.points)
        == centroids.assign(df).select("segment").distinct().count()
        == clusters
    )


def test_assign_breaks_ties_by_smallest_label(frame):
    centroids = clustering.centroids(
        frame([(5, 2.0), (3, 0.0), (None, 9.0)], "team int, x double"), "team", ["x"]
    )
    assert centroids.distances()[3, 5] == 2.0
    assigned = centroids.assign(
        frame([(1.0,), (4.0,), (None,)], "x double"), distance="distance"
    )
    assert_rows_equal(assigned, [(1.0, 3, 1.0), (4.0, 5, 2.0), (None, 3, 0.0)])


def test_elbow_curve_matches_errors_of_true_clusters(spark, blobs):
    def get_stats(labels):
        sq_distances = (
            (
                blobs[COORDINATE_COLUMNS]
                - blobs.groupby(labels)[COORDINATE_COLUMNS].transform("mean")
            )
            ** 2
        ).sum(axis=1)
        return 400, sq_distances.sum(), np.sqrt(sq_distances).mean()

    curve = clustering.elbow(
        spark.createDataFrame(blobs), COORDINATE_COLUMNS, [1, 2, 4], restarts=3
    )
    expected = [
        (1, *get_stats(blobs.planted // 4)),
        (2, *get_stats(blobs.planted // 2)),
        (4, *get_stats(blobs.planted)),
    ]
    assert_rows_equal(curve, expected)


def test_hierarchical_clustering_separates_distant_pairs_first(spark, blobs):
    hierarchy = clustering.hierarchical_clusters(
        spark.createDataFrame(blobs), "id", COORDINATE_COLUMNS, sizes=(2, 4)
    )
    assert_rows_equal(hierarchy, zip(blobs.id, blobs.planted // 2, blobs.planted))


def test_hierarchical_cluster_count_is_capped_by_distinct_points(frame):
    df = frame(enumerate([9.0, 0.1, 0.1, 0.1, 1.0]), "id int, x double")
    hierarchy = clustering.hierarchical_clusters(df, "id", ["x"], sizes=(2, 8))
    assert_rows_equal(
        hierarchy, [(0, 0, 0), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 2)]
    )


def test_pca_matches_numpy_svd(spark, blobs):
    df = spark.createDataFrame(blobs)
    centered = blobs[COORDINATE_COLUMNS] - blobs[COORDINATE_COLUMNS].mean()
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])
    components = fit_pca(df, COORDINATE_COLUMNS, 2)
    assert components.variances == pytest.approx(singular_values**2 / 399)
    assert_rows_equal(
        components.project(df).select("id", "pc1", "pc2"),
        (centered @ axes.T).itertuples(),
    )
