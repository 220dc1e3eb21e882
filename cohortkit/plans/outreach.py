"""Outreach targeting: rank low-utilization members in low-income areas by descending score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.aggregate import (
    aggregate_numeric,
    ratio_of_sums,
    with_overall_group,
)
from cohortkit.operators.cleaning import zero_filled
from cohortkit.operators.clustering import kmeans
from cohortkit.operators.joins import LookupTable, lookup_join
from cohortkit.operators.ranking import deduplicate_by_key, top_k_per_group
from cohortkit.operators.reshape import crosstab_margins, pivot_values
from cohortkit.operators.sampling import SEED
from cohortkit.operators.scaling import normalize_rows, prefix_column_names
from cohortkit.plans.areas import RATIOS, load_census_rows, income_segments
from cohortkit.plans.extract import FEATURES, KEY, is_plan_year
from cohortkit.plans.periods import CURRENT_YEAR
from cohortkit.plans.quality import (
    TRACKED_MEASURES,
    read_eligible_results,
    compute_gap_rates,
)
from cohortkit.runtime import materialize, run_concurrently
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

PILOT_SCORE_THRESHOLD = 0.19
PILOT_MIN_AGE = 65
OUTREACH_SIZE = 600
NUM_SEGMENTS = 3


def segment_members(
    members: DataFrame, features: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``member_segment`` using k-means on row-normalized features; segment 0 has the lowest mean ``medical_cost``."""
    normalized_df = materialize(
        normalize_rows(zero_filled(members, features), features, "unit_")
    )
    model = kmeans(
        normalized_df, prefix_column_names("unit_", features), NUM_SEGMENTS, seed
    ).numbered_by(normalized_df, F.avg("medical_cost"))
    return model.assign(normalized_df, "member_segment").drop(*model.features)


def segment_targets(
    members: DataFrame,
    key_col: str,
    features: Sequence[str],
    score_col: str,
    data_dir: str,
    workspace: Workspace,
    size: int = OUTREACH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign member and area segments, then rank the top-scoring members who are in segment 0 of both.

    ``members`` must have a ``zip`` column and ``features`` must include ``medical_cost``; member segment 0
    has the lowest mean cost. The result replaces the feature columns with both segments and ``outreach_rank``.
    Exports ``outreach_list`` as CSV and reports both segmentations and their crosstab.
    """
    spark = members.sparkSession
    passthrough_cols = [name for name in members.columns if name not in features]
    segmented_df, area_lookup = run_concurrently(
        spark,
        lambda: segment_members(members, features, seed),
        lambda: LookupTable(
            income_segments(spark, data_dir, NUM_SEGMENTS, seed), "zip"
        ),
    )
    joined_df = materialize(area_lookup.join(segmented_df))
    candidates = joined_df.where(
        (F.col("member_segment") == 0) & (F.col("area_segment") == 0)
    ).select(key_col, score_col)
    ranks = top_k_per_group(candidates, [], [F.desc(score_col), key_col], size).select(
        key_col, F.col("rank").cast("int")
    )
    targets = lookup_join(
        joined_df.select(*passthrough_cols, "member_segment", "area_segment"),
        ranks.toDF(key_col, "outreach_rank"),
        key_col,
    )
    census_df = area_lookup.join(load_census_rows(spark, data_dir))
    run_concurrently(
        spark,
        lambda: workspace.export(
            "outreach_list",
            targets.dropna(subset=["outreach_rank"]),
            order=["outreach_rank"],
        ),
        lambda: workspace.report(
            member_segments=aggregate_numeric(
                joined_df, ["member_segment"], columns=features
            ),
            area_segments=census_df.groupBy("area_segment").agg(*ratio_of_sums(RATIOS)),
            segment_cross_table=lambda: crosstab_margins(
                joined_df, "member_segment", "area_segment"
            ),
        ),
    )
    return targets


def segment_outreach_list(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    threshold: float = PILOT_SCORE_THRESHOLD,
    size: int = OUTREACH_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Segment a plan year's seniors with ``prior_score`` at or above ``threshold`` and rank the outreach targets."""
    members = _read_pilot_candidates(spark, data_dir, year, threshold).select(
        KEY, "person_id", "zip", "prior_score", *FEATURES
    )
    return segment_targets(
        members,
        KEY,
        FEATURES,
        "prior_score",
        data_dir,
        Workspace(spark, output),
        size,
        seed,
    )


def segment_care_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    threshold: float = PILOT_SCORE_THRESHOLD,
    measures: Sequence[str] = TRACKED_MEASURES,
    seed: int = SEED,
) -> DataFrame:
    """Aggregate open care gaps by candidate segment to show which would benefit most from outreach.

    Returns the eligible count, gap count and gap rate per member segment and measure, with ``(all)`` totals
    for both dimensions. A person with multiple records takes the segment of the record with the highest key.
    """
    candidates = _read_pilot_candidates(spark, data_dir, year, threshold).select(
        KEY, "person_id", *FEATURES
    )
    person_segments = deduplicate_by_key(
        segment_members(candidates, FEATURES, seed), "person_id", [F.desc(KEY)]
    )
    results = read_eligible_results(spark, data_dir, [year], measures).join(
        person_segments, "person_id"
    )
    return compute_gap_rates(
        with_overall_group(results, "measure_name"), ["measure_name"], "member_segment"
    )


def pilot_measure_history(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    threshold: float = PILOT_SCORE_THRESHOLD,
    measures: Sequence[str] = TRACKED_MEASURES,
) -> DataFrame:
    """Return each candidate's measure compliance for ``year`` and the prior year, for use in outreach calls.

    The result has one row per person and measure for which they were eligible in either year.
    """
    results = read_eligible_results(spark, data_dir, [year - 1, year], measures)
    history = pivot_values(
        results,
        ["person_id", "measure_name"],
        "measure_year",
        [year - 1, year],
        ["numerator"],
    )
    candidates_by_person = _read_pilot_candidates(
        spark, data_dir, year, threshold
    ).groupBy("person_id")
    return history.toDF(
        "person_id", "measure_name", "met_last_year", "met_this_year"
    ).join(
        candidates_by_person.agg(F.max("prior_score").alias("prior_score")), "person_id"
    )


def _read_pilot_candidates(
    spark: SparkSession, data_dir: str, year: int, threshold: float
) -> DataFrame:
    is_candidate = (
        is_plan_year(year)
        & (F.col("age") >= PILOT_MIN_AGE)
        & (F.col("prior_score") >= threshold)
    )
    return Tables(spark, data_dir).where("member_years", is_candidate)
