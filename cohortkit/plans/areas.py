"""Census ratios and socio-economic segmentation for member zip codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.numeric import sum_or_zero
from cohortkit.functions.text import postal_code, zero_pad
from cohortkit.operators.aggregate import aggregate_numeric, ratio_of_sums
from cohortkit.operators.clustering import centroids, elbow, kmeans
from cohortkit.operators.imputation import fit_fill_values, impute
from cohortkit.operators.joins import lookup_join
from cohortkit.operators.profile import audit_keys
from cohortkit.operators.sampling import SEED, Share
from cohortkit.operators.scaling import Scaler, normalize_rows, prefix_column_names
from cohortkit.plans.membership import get_latest_spans
from cohortkit.plans.segments import (
    VALIDATION_FRACTION,
    is_development_sample,
    sample_comparison,
    with_validation_split,
)
from cohortkit.runtime import materialize, run_concurrently
from cohortkit.sources.tables import read_table
from cohortkit.sources.workspace import Workspace

CENSUS_YEAR = 2016

# Ratio name -> (numerator columns to sum, denominator column).
RATIOS = {
    "disabled_ratio": (("disabled",), "population"),
    "mid_earner_ratio": (("mid_earners",), "adults"),
    "high_earner_ratio": (("high_earners",), "adults"),
    "graduate_ratio": (("graduates",), "adults"),
    "widowed_divorced_ratio": (("widowed", "divorced"), "adults"),
    "food_aid_ratio": (("food_aid",), "households"),
    "couple_ratio": (("couples",), "households"),
    "living_alone_ratio": (("living_alone",), "households"),
    "transit_ratio": (("transit_users",), "commuters"),
}


def load_census_rows(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Load census rows for one year, zero-padding zip codes to five digits. A zip can have multiple rows."""
    census_df = read_table(spark, data_dir, "area_census")
    return census_df.where(F.col("census_year") == year).withColumn(
        "zip", zero_pad("zip", 5)
    )


def load_home_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each person's ``zip`` from their latest enrolment span."""
    spans_df = get_latest_spans(read_table(spark, data_dir, "enrollment"), "person_id")
    return spans_df.select("person_id", postal_code("zip").alias("zip"))


def area_ratios(
    spark: SparkSession, data_dir: str, *, year: int = CENSUS_YEAR
) -> DataFrame:
    """Compute socio-economic ratios per zip code, summing counts across its census rows before dividing."""
    census_df = load_census_rows(spark, data_dir, year)
    return census_df.groupBy("zip").agg(
        sum_or_zero("population").alias("population"), *ratio_of_sums(RATIOS)
    )


def income_segments(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign each census zip an ``area_segment`` by clustering its row-normalised ratios.

    Segment 0 has the lowest mean high-earner ratio.
    """
    areas_df = materialize(area_ratios(spark, data_dir))
    ratio_cols = list(RATIOS)
    normalized_df = normalize_rows(
        impute(areas_df, fit_fill_values(areas_df, mean=ratio_cols)),
        ratio_cols,
        "unit_",
    )
    centres = kmeans(
        normalized_df, prefix_column_names("unit_", ratio_cols), k, seed
    ).numbered_by(normalized_df, F.avg("high_earner_ratio"))
    return centres.assign(normalized_df, "area_segment").select("zip", "area_segment")


def area_segmentation(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Cluster member zip codes on their standardised census ratios, weighting each zip equally.

    Writes the ``person_segments`` table and reports census coverage, segment profiles and centroid distances.
    """
    home_zips_df = materialize(load_home_zips(spark, data_dir))
    zip_counts_df = _count_persons_by_zip(home_zips_df)
    census_df = area_ratios(spark, data_dir)
    ratio_cols = list(RATIOS)
    areas_df = materialize(zip_counts_df.join(census_df, "zip"))
    scaled_df = Scaler.fit(areas_df, ratio_cols).standardize(areas_df, "z_")
    feature_cols = prefix_column_names("z_", ratio_cols)
    segmented_df = materialize(
        kmeans(scaled_df, feature_cols, k, seed)
        .numbered_by(scaled_df, F.min("zip"))
        .assign(scaled_df)
    )
    centres = centroids(segmented_df, "segment", feature_cols)
    workspace = Workspace(spark, output)
    run_concurrently(
        spark,
        lambda: workspace.save(
            "person_segments",
            lookup_join(home_zips_df, segmented_df.select("zip", "segment"), "zip"),
        ),
        lambda: workspace.report(
            census_coverage=audit_keys(
                {"member_zips": zip_counts_df.select("zip")}, census_df, F.col("zip")
            ),
            segment_profile=aggregate_numeric(
                segmented_df, ["segment"], columns=ratio_cols
            ),
            centre_distances=centres.distance_table(spark),
        ),
    )
    return segmented_df.select(
        "zip", "persons", "segment", centres.distance_to("segment").alias("distance")
    )


def area_segment_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    max_k: int = 9,
    validation_share: Share = VALIDATION_FRACTION,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit area segments on the development sample and assess their stability on the validation sample.

    Segment 0 has the lowest mean high-earner ratio. The ``distortion_K`` columns hold the elbow curve: the mean
    distance from the development sample's unit-normalised ratios to the nearest of K centroids. Reports the elbow
    curve, a comparison of segment sizes and mean ratios across both samples, and the distances between centroids.
    """
    ratio_cols = list(RATIOS)
    areas_df = materialize(
        _count_persons_by_zip(load_home_zips(spark, data_dir)).join(
            area_ratios(spark, data_dir), "zip"
        )
    )
    areas_df = with_validation_split(areas_df, "zip", validation_share, seed)
    scaled_df = Scaler.fit(
        areas_df.where(is_development_sample()), ratio_cols
    ).standardize(areas_df, "z_")
    dev_df = scaled_df.where(is_development_sample())
    feature_cols = prefix_column_names("z_", ratio_cols)
    elbow_df, centres = run_concurrently(
        spark,
        lambda: elbow(
            normalize_rows(dev_df, ratio_cols), ratio_cols, range(1, max_k + 1), seed
        ),
        lambda: kmeans(dev_df, feature_cols, k, seed).numbered_by(
            dev_df, F.avg("z_high_earner_ratio")
        ),
    )
    segmented_df = centres.assign(scaled_df, distance="distance")
    Workspace(spark, output).report(
        elbow_curve=elbow_df,
        sample_comparison=sample_comparison(segmented_df, ratio_cols),
        centre_distances=centres.distance_table(spark),
    )
    distortion_by_k = {row.k: row.mean_distance for row in elbow_df.collect()}
    distortion_cols = (
        F.lit(distortion_by_k.get(n)).cast("double").alias(f"distortion_{n}")
        for n in range(1, max_k + 1)
    )
    return segmented_df.select("zip", "sample", "segment", "distance", *distortion_cols)


def _count_persons_by_zip(home_zips_df: DataFrame) -> DataFrame:
    return (
        home_zips_df.dropna(subset=["zip"])
        .groupBy("zip")
        .agg(F.count("*").alias("persons"))
    )
