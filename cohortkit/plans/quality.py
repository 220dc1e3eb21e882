"""Quality measure jobs: per-person care gaps, call priority ranking and contract scorecards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.numeric import safe_ratio
from cohortkit.functions.rowwise import case_when
from cohortkit.operators.aggregate import rates_with_total
from cohortkit.operators.joins import attach_features
from cohortkit.operators.ranking import priority_index
from cohortkit.operators.reshape import pivot_values
from cohortkit.plans.claims import count_visit_days
from cohortkit.plans.membership import active_members, get_latest_spans
from cohortkit.plans.periods import (
    ACTIVITY_PERIOD,
    CURRENT_YEAR,
    MEMBERSHIP_MONTH,
    PLAN_YEARS,
)
from cohortkit.runtime import materialize
from cohortkit.sources.tables import Tables, read_table
from cohortkit.sources.workspace import Workspace

TRACKED_MEASURES = (
    "bmi_check",
    "breast_screen",
    "colon_screen",
    "sugar_control",
    "eye_exam",
    "kidney_check",
    "bone_screen",
    "arthritis_care",
    "heart_statin",
    "discharge_review",
    "therapy_review",
    "pressure_refills",
    "diabetes_refills",
    "statin_refills",
    "diabetes_statin",
)
GAP, MET, NOT_ELIGIBLE = 1, 0, -1

# Call priority weights. The negative weight ranks persons with fewer visits higher.
PRIORITY_WEIGHTS = {"eligible": 0.2, "gaps": 0.4, "primary_care_visits": -0.4}

RATED_DOMAINS = ("Clinical", "Operations", "Safety")


def read_eligible_results(
    spark: SparkSession, data_dir: str, years: Sequence[int], measures: Sequence[str]
) -> DataFrame:
    """Return one result per person, year and measure for which the person was eligible."""
    predicate = F.col("measure_year").isin(*years) & F.col("measure_name").isin(
        *measures
    )
    return _deduplicate_results(
        read_table(spark, data_dir, "member_measures").where(predicate)
    ).where(F.col("denominator") > 0)


def compute_gap_rates(
    results: DataFrame, group_cols: Sequence[str], rollup_col: str
) -> DataFrame:
    """Aggregate eligible results into ``eligible``, ``gaps`` and ``gap_rate`` per ``rollup_col`` value and ``(all)``."""
    rates = rates_with_total(results, group_cols, rollup_col, F.col("numerator") == 0)
    return rates.withColumnsRenamed(
        {"records": "eligible", "events": "gaps", "rate": "gap_rate"}
    )


def measure_compliance(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    measures: Sequence[str] = TRACKED_MEASURES,
) -> DataFrame:
    """Count eligible measures and open gaps per person, with a flag per measure: 1 gap, 0 met, -1 not eligible."""
    results = read_table(spark, data_dir, "member_measures").where(
        (F.col("measure_year") == year) & F.col("measure_name").isin(*measures)
    )
    is_eligible = F.col("denominator") > 0
    numerator = F.col("numerator")
    gap_status = case_when(
        [(is_eligible & (numerator == 0), GAP), (is_eligible & (numerator > 0), MET)],
        NOT_ELIGIBLE,
    )
    gap_flags = (
        F.max(
            F.when(F.col("measure_name") == name, F.col("state")).otherwise(
                NOT_ELIGIBLE
            )
        ).alias(f"gap_{name}")
        for name in measures
    )
    percent_met = safe_ratio(
        F.count_if(F.col("state") == MET),
        F.count_if(is_eligible),
        default=0,
        scale=100,
        digits=2,
    )
    return (
        _deduplicate_results(results)
        .withColumn("state", gap_status)
        .groupBy("person_id")
        .agg(
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(F.col("state") == GAP).alias("gaps"),
            percent_met.alias("percent_met"),
            *gap_flags,
        )
    )


def measure_gap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eligible count, gap count and gap rate by measure and year, per contract and for ``(all)``."""
    tables = Tables(spark, data_dir)
    contracts = get_latest_spans(tables["enrollment"], "person_id").select(
        "person_id", "contract"
    )
    results = (
        _deduplicate_results(tables["member_measures"])
        .where(F.col("denominator") > 0)
        .join(contracts, "person_id", "left")
    )
    return compute_gap_rates(results, ["measure_year", "measure_name"], "contract")


def measure_results_by_year(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = PLAN_YEARS
) -> DataFrame:
    """Pivot results by year for each person and measure, retaining persons with missing years."""
    results = read_table(spark, data_dir, "member_measures").where(
        F.col("measure_year").isin(*years) & F.col("measure_name").isNotNull()
    )
    return pivot_values(
        results,
        ["person_id", "measure_name"],
        "measure_year",
        years,
        ["numerator", "denominator"],
    )


def call_priority_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = MEMBERSHIP_MONTH,
    period: Period = ACTIVITY_PERIOD,
    weights: Mapping[str, float] = PRIORITY_WEIGHTS,
) -> DataFrame:
    """Rank all active persons for calls, prioritizing more eligible measures, more gaps and fewer primary care visits."""
    tables = Tables(spark, data_dir)
    visits = count_visit_days(
        tables["claim_lines"], tables["code_lists"], period, "primary_care"
    )
    compliance = measure_compliance(spark, data_dir, year=period.last.year).select(
        "person_id", "eligible", "gaps"
    )
    members = active_members(spark, data_dir, month=month).select(
        "person_id", "member_id"
    )
    persons = attach_features(
        members.join(compliance, "person_id", "left"), {"visits": visits}, "member_id"
    )
    return priority_index(
        persons.select("person_id", *PRIORITY_WEIGHTS).fillna(0),
        weights,
        "person_id",
        "call_rank",
    )


def measure_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    dashboard_years: Sequence[int] = (2021, 2022),
    load_months: Sequence[int] = (201908, 202008),
    output: str | None = None,
) -> DataFrame:
    """Sum current and prior-year measure results across contracts, retaining weights and star cut points.

    Exports ``scorecard`` as CSV.
    """
    cut_point_cols = [f"cut_{star}" for star in range(2, 6)]
    scorecard = materialize(
        _read_rated_measures(spark, data_dir)
        .where(
            F.col("dashboard_year").isin(*dashboard_years)
            & F.col("load_month").isin(*load_months)
        )
        .groupBy(
            "dashboard_year",
            "load_month",
            "special_needs",
            "domain",
            "measure_name",
            "weight",
            *cut_point_cols,
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("num", "den", "prior_num", "prior_den", "enrolled")
            )
        )
    )
    Workspace(spark, output).export("scorecard", scorecard)
    return scorecard


def contract_star_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    dashboard_year: int = 2022,
    previous_load_month: int = 201908,
    output: str | None = None,
) -> DataFrame:
    """Return the ``current`` and ``previous`` star ratings per contract and measure, as reported (not recomputed).

    Exports ``star_ratings`` as CSV, partitioned by ``edition``.
    """
    is_current = F.col("dashboard_year") == dashboard_year
    is_previous = (F.col("dashboard_year") == dashboard_year - 1) & (
        F.col("load_month") == previous_load_month
    )
    edition = F.when(is_current, "current").otherwise("previous").alias("edition")
    ratings = materialize(
        _read_rated_measures(spark, data_dir)
        .where(is_current | is_previous)
        .select(edition, "contract", "special_needs", "measure_name", "star", "weight")
        .distinct()
    )
    Workspace(spark, output).export("star_ratings", ratings, by=["edition"])
    return ratings


def _deduplicate_results(member_measures: DataFrame) -> DataFrame:
    """Deduplicate results by person, year and measure. On conflict, "eligible" and "met" take precedence."""
    return (
        member_measures.where(F.col("measure_name").isNotNull())
        .groupBy("person_id", "measure_year", "measure_name")
        .agg(
            F.max("numerator").alias("numerator"),
            F.max("denominator").alias("denominator"),
        )
    )


def _read_rated_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measure_summary").where(
        (F.col("summary_type") == "Measure")
        & (F.col("rated") == 1)
        & F.col("domain").isin(*RATED_DOMAINS)
    )
