"""Unsupervised learning jobs on the extract: segmentation, PCA and density-based clustering."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.rowwise import recode
from cohortkit.operators.aggregate import aggregate_numeric
from cohortkit.operators.cleaning import zero_filled
from cohortkit.operators.clustering import (
    MAX_CENTRES,
    centroids,
    elbow,
    hierarchical_clusters,
    kmeans,
)
from cohortkit.operators.dbscan import dbscan
from cohortkit.operators.pca import fit_pca
from cohortkit.operators.quantiles import bin_fixed
from cohortkit.operators.reshape import melt, pivot_values
from cohortkit.operators.sampling import SEED, Share, split_holdout
from cohortkit.operators.scaling import Scaler, normalize_rows, prefix_column_names
from cohortkit.plans.extract import FEATURES, KEY, all_records, is_plan_year
from cohortkit.plans.periods import TRAINING_YEAR
from cohortkit.runtime import (
    collect_bounded,
    local_frame,
    materialize,
    run_concurrently,
)
from cohortkit.sources.workspace import Workspace

STANDARDISED_FEATURES = prefix_column_names("z_", FEATURES)
USAGE_FEATURES = (
    "pcp_visits",
    "specialist_visits",
    "er_visits",
    "inpatient_days",
    "lab_tests",
    "drug_count",
)
RISK_THRESHOLDS = (1, 2)
VALIDATION_FRACTION = Fraction(142, 379)
SPLIT_NAMES = {"train": "development", "test": "validation"}


def with_validation_split(
    df: DataFrame, key: str, validation_share: Share, seed: int
) -> DataFrame:
    """Add a ``sample`` column: validation for the given fraction of rows (rounded up), development for the rest."""
    return df.withColumn(
        "sample", recode(split_holdout(df, validation_share, key, seed), SPLIT_NAMES)
    )


def is_development_sample() -> Column:
    """Return a predicate for the development sample, which is used to fit scalers and centroids."""
    return F.col("sample") == SPLIT_NAMES["train"]


def sample_comparison(segmented: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each segment's record count and feature means, pivoted to one column per sample."""
    profile = aggregate_numeric(segmented, ["segment", "sample"], columns=features)
    metrics = melt(profile, ["records", *features], ["segment", "sample"])
    return pivot_values(
        metrics, ["segment", "feature"], "sample", list(SPLIT_NAMES.values()), ["value"]
    )


def member_segment_map(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 3,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Return each record's k-means segment and its projection onto the first two principal components.

    Segments are numbered by ascending mean medical cost. Reports the standardised centroids and each segment's
    size and unscaled means.
    """
    records = _with_standardised_features(all_records(spark, data_dir))
    cluster_model, pca_model = run_concurrently(
        spark,
        lambda: kmeans(records, STANDARDISED_FEATURES, k, seed).numbered_by(
            records, F.avg("medical_cost")
        ),
        lambda: fit_pca(records, STANDARDISED_FEATURES, 2),
    )
    segmented = cluster_model.assign(records)
    Workspace(spark, output).report(
        centres=cluster_model.to_table(spark),
        segment_profile=aggregate_numeric(segmented, ["segment"], columns=FEATURES),
    )
    return pca_model.project(segmented).select(KEY, "segment", "pc1", "pc2")


def elbow_curve(
    spark: SparkSession, data_dir: str, *, max_k: int = 9, seed: int = SEED
) -> DataFrame:
    """Compute the k-means error on L2-normalised records for each k up to ``max_k``, to help choose k."""
    return elbow(
        normalize_rows(all_records(spark, data_dir), FEATURES),
        FEATURES,
        range(1, max_k + 1),
        seed,
    )


def segment_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    validation_share: Share = VALIDATION_FRACTION,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Check segment stability by fitting k-means on a development sample and applying it to a validation sample.

    Reports segment sizes and means for both samples, and the pairwise distances between centroids.
    """
    records = with_validation_split(
        all_records(spark, data_dir), KEY, validation_share, seed
    )
    scaled = _with_standardised_features(
        records, records.where(is_development_sample())
    )
    development = scaled.where(is_development_sample())
    cluster_model = kmeans(development, STANDARDISED_FEATURES, k, seed).numbered_by(
        development, F.avg("medical_cost")
    )
    segmented = cluster_model.assign(scaled, distance="distance")
    Workspace(spark, output).report(
        sample_comparison=sample_comparison(segmented, FEATURES),
        centre_distances=cluster_model.distance_table(spark),
    )
    return segmented.select(KEY, "sample", "segment", "distance")


def group_centroid_distances(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "market",
    output: str | None = None,
) -> DataFrame:
    """Compute pairwise distances between group centroids on standardised features. Reports each group's profile."""
    records = _with_standardised_features(all_records(spark, data_dir)).dropna(
        subset=[group]
    )
    profile = materialize(
        aggregate_numeric(records, [group], columns=[*FEATURES, *STANDARDISED_FEATURES])
    )
    Workspace(spark, output).report(group_profile=profile.drop(*STANDARDISED_FEATURES))
    group_sizes = dict(
        collect_bounded(
            profile.select(group, "records"), MAX_CENTRES, f"groups of {group}"
        )
    )
    distances = centroids(profile, group, STANDARDISED_FEATURES).distances()
    return local_frame(
        spark,
        [
            (str(a), str(b), group_sizes[a], group_sizes[b], distance)
            for (a, b), distance in distances.items()
        ],
        f"{group}_a string, {group}_b string, records_a bigint, records_b bigint, distance double",
    )


def nearest_centroid_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = USAGE_FEATURES,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Compute a usage centroid per risk band in the training year and assign later records to the nearest one."""
    records = all_records(spark, data_dir)
    train = records.where(is_plan_year(training_year)).withColumn(
        "segment", bin_fixed("risk_score", RISK_THRESHOLDS)
    )
    later_records = records.where(F.col("plan_year") > training_year)
    assigned = centroids(train, "segment", features).assign(
        later_records, distance="distance"
    )
    return assigned.select(KEY, F.col("segment").cast("int"), "distance")


def principal_components(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    components: int = 20,
) -> DataFrame:
    """Return PCA loadings and explained variance for the features after min-max scaling to [0, 1]."""
    records = all_records(spark, data_dir)
    return fit_pca(
        Scaler.fit(records, features).rescale(records), features, components
    ).loadings(spark)


def hierarchical_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (2, 4, 8),
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster the standardised records hierarchically, from coarse to fine. Reports segment sizes at each level."""
    clusters = hierarchical_clusters(
        _with_standardised_features(all_records(spark, data_dir)),
        KEY,
        STANDARDISED_FEATURES,
        sizes,
        seed,
    )
    levels = melt(
        clusters, clusters.columns[1:], dtype="int", name="level"
    ).withColumnRenamed("value", "segment")
    Workspace(spark, output).report(
        segment_sizes=levels.groupBy("level", "segment").count()
    )
    return clusters


def density_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("risk_score", "cost_trend"),
    eps: float = 0.05,
    min_points: Sequence[int] = (2, 120),
) -> DataFrame:
    """Run DBSCAN for each ``min_points`` value, by default on risk and cost trend. Unclustered records are noise."""
    return dbscan(all_records(spark, data_dir), KEY, features, eps, min_points)


def _with_standardised_features(
    records: DataFrame, train: DataFrame | None = None
) -> DataFrame:
    """Fill null features with 0 and add standardised ``z_`` columns, fitting the scaler on ``train`` if given."""
    scaler = Scaler.fit(records if train is None else train, FEATURES)
    return scaler.standardize(zero_filled(records, FEATURES), "z_")
