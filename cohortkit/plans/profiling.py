"""Data profiling and exploratory analysis of the extract and enrolment data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from cohortkit.operators.aggregate import aggregate_numeric
from cohortkit.operators.association import (
    association_matrix,
    chi_square,
    contingency_table,
)
from cohortkit.operators.cleaning import select_columns
from cohortkit.operators.profile import (
    cardinality_profile,
    describe_categorical,
    describe_numeric,
    frequency_table,
    histogram,
    modes,
    null_profile,
)
from cohortkit.operators.reshape import crosstab, transpose_summary_table
from cohortkit.plans.extract import FEATURES, all_records, load_labelled_records
from cohortkit.plans.periods import PLAN_YEARS
from cohortkit.sources.tables import read_table

ENROLMENT_CATEGORIES = (
    "status",
    "product",
    "contract",
    "plan_type",
    "market",
    "state",
    "county",
    "gender",
    "sales_channel",
    "survey_answer",
)
TESTED_ATTRIBUTES = (
    "gender",
    "plan_type",
    "market",
    "sales_channel",
    "special_needs",
    "plan_id",
)


def numeric_profile(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles per feature and plan year."""
    return describe_numeric(all_records(spark, data_dir), features, ["plan_year"])


def categorical_profile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = ENROLMENT_CATEGORIES
) -> DataFrame:
    """Build a frequency table of the raw categorical enrolment columns to reveal inconsistent values."""
    return frequency_table(read_table(spark, data_dir, "enrollment"), columns)


def text_column_summary(
    spark: SparkSession, data_dir: str, *, table: str = "member_years"
) -> DataFrame:
    """Return one row per string column with its completeness, distinct count and mode."""
    df = read_table(spark, data_dir, table)
    return describe_categorical(df, select_columns(df, StringType))


def feature_modes(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return all modes of each feature, including null, to help detect default or placeholder values."""
    return modes(all_records(spark, data_dir), features, dropna=False, dtype="double")


def column_completeness(
    spark: SparkSession, data_dir: str, *, table: str = "member_years"
) -> DataFrame:
    """Return the null count and exact distinct count of each column, and flag constant columns."""
    return cardinality_profile(read_table(spark, data_dir, table))


def feature_coverage_by_year(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute feature completeness per plan year. A model cannot score a year in which its inputs are missing."""
    return null_profile(all_records(spark, data_dir), features, ["plan_year"])


def feature_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Compute an equal-width histogram with counts and densities for each feature."""
    return histogram(all_records(spark, data_dir), features, bins)


def correlation_matrix(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute covariance, correlation and distances for each feature pair, using pairwise-complete records."""
    return association_matrix(all_records(spark, data_dir), features)


def chi_square_tests(
    spark: SparkSession, data_dir: str, *, attributes: Sequence[str] = TESTED_ATTRIBUTES
) -> DataFrame:
    """Run a chi-square test of independence between each attribute and ``lapsed``."""
    return chi_square(load_labelled_records(spark, data_dir), attributes, "lapsed")


def lapse_contingency_table(
    spark: SparkSession, data_dir: str, *, attributes: Sequence[str] = TESTED_ATTRIBUTES
) -> DataFrame:
    """Return observed and expected lapse counts per attribute level to show which levels drive an association."""
    return contingency_table(
        load_labelled_records(spark, data_dir), attributes, "lapsed"
    )


def lapse_feature_contrast(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare feature means between members who ``stayed`` and members who ``lapsed``."""
    means = aggregate_numeric(
        load_labelled_records(spark, data_dir), ["lapsed"], columns=features
    ).drop("records")
    return transpose_summary_table(means, "lapsed", [0, 1]).toDF(
        "feature", "stayed", "lapsed"
    )


def market_persons_by_year(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = PLAN_YEARS
) -> DataFrame:
    """Count distinct persons per market, pivoted by plan year."""
    person_counts = crosstab(
        all_records(spark, data_dir),
        ["market"],
        "plan_year",
        years,
        distinct="person_id",
    )
    return person_counts.toDF("market", *(f"persons_{year}" for year in years))
