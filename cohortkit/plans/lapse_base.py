"""The training table for lapse models: one plan year's records joined with their features and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.numeric import clip, safe_ratio
from cohortkit.functions.rowwise import flag, row_sum
from cohortkit.functions.text import clean_id
from cohortkit.operators.aggregate import funnel, value_counts
from cohortkit.operators.checks import check_table
from cohortkit.operators.imputation import fit_fill_values, impute
from cohortkit.operators.joins import join_outer, lookup_join
from cohortkit.operators.reshape import melt
from cohortkit.plans.contacts import grievance_category_counts
from cohortkit.plans.extract import FEATURES, KEY, MAX_TENURE, is_plan_year
from cohortkit.plans.lapse_scores import get_lapse_outcomes
from cohortkit.plans.membership import get_latest_spans, with_clean_ids
from cohortkit.plans.periods import SCORING_YEAR
from cohortkit.plans.quality import (
    MET,
    NOT_ELIGIBLE,
    TRACKED_MEASURES,
    measure_compliance,
)
from cohortkit.runtime import materialize
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

MODE_IMPUTED_COLUMNS = ("gender", "plan_type")
BENEFIT_CHANGES = ("premium_change", "deductible_change", "copay_change")
LAPSE_MEASURES = (
    "bmi_check",
    "breast_screen",
    "colon_screen",
    "sugar_control",
    "eye_exam",
    "discharge_review",
    "pressure_refills",
    "diabetes_refills",
    "statin_refills",
    "blood_pressure",
)
GAP_COLUMNS = tuple(f"gap_{name}" for name in LAPSE_MEASURES)
ZERO_IMPUTED_COLUMNS = (*FEATURES, *BENEFIT_CHANGES, "grievances", "compliance_ratio")


def lapse_modelling_base(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SCORING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Build one year's lapse training table with tenure, grievances, care gaps, benefit changes and outcome.

    Keeps records outside special needs plans that have a non-null tenure in the member's latest enrolment span and
    a known ``outcome``. Imputes missing care gaps with -1, other numeric columns with 0, and categorical columns
    with the mode. Reports the row count after each filter, the class distribution, the fill values and the
    constant columns.
    """
    tables = Tables(spark, data_dir)
    records = (
        tables["member_years"]
        .where(is_plan_year(year))
        .withColumn("member_id", clean_id("member_id"))
    )
    enriched = materialize(
        lookup_join(
            records.drop("tenure_months"),
            _build_member_features(tables, year),
            "member_id",
        )
    )
    filters = {
        "no_special_needs": F.col("special_needs") == "N",
        "enrolled": F.col("span_id").isNotNull(),
        "tenure_known": F.col("tenure_months").isNotNull(),
        "outcome_known": F.col("outcome").isNotNull(),
    }
    filtered, funnel_counts = funnel(enriched, filters)
    plan_changes = (
        tables["plan_changes"]
        .where(is_plan_year(year))
        .select("plan_id", *BENEFIT_CHANGES)
        .distinct()
    )
    joined = lookup_join(
        filtered, _build_person_features(tables, year), "person_id"
    ).join(plan_changes, "plan_id", "left")
    feature_columns = [*MODE_IMPUTED_COLUMNS, *ZERO_IMPUTED_COLUMNS, *GAP_COLUMNS]
    raw_base = materialize(
        joined.select(KEY, "person_id", "member_id", *feature_columns, "outcome")
    )
    constant_fills = dict.fromkeys(ZERO_IMPUTED_COLUMNS, 0) | dict.fromkeys(
        GAP_COLUMNS, NOT_ELIGIBLE
    )
    fill_values = fit_fill_values(
        raw_base, mode=MODE_IMPUTED_COLUMNS, constant=constant_fills
    )
    base = impute(raw_base, fill_values)
    check_table(base, key=KEY)
    feature_ranges = (
        melt(base, feature_columns, dtype="string")
        .groupBy("feature")
        .agg(F.min("value"), F.max("value"))
    )
    Workspace(spark, output).report(
        base_funnel=funnel_counts,
        class_shares=lambda: value_counts(base, "outcome"),
        fill_values=melt(fill_values, feature_columns, dtype="string"),
        constant_columns=feature_ranges.toDF("feature", "value", "highest")
        .where("value <=> highest")
        .drop("highest"),
    )
    return base


def _build_member_features(tables: Tables, year: int) -> DataFrame:
    spans = get_latest_spans(with_clean_ids(tables["enrollment"]), "member_id")
    grievances = grievance_category_counts(
        tables.spark, tables.data_dir, period=Period.year(year)
    )
    feature_tables = [
        spans.select(
            "member_id",
            "span_id",
            clip("tenure_months", high=MAX_TENURE).alias("tenure_months"),
        ),
        get_lapse_outcomes(tables["enrollment"]),
        grievances.select("member_id", F.col("total").alias("grievances")),
    ]
    return join_outer(feature_tables, "member_id")


def _build_person_features(tables: Tables, year: int) -> DataFrame:
    """Build each person's care gap flags and compliance ratio.

    The ratio covers only tracked measures, although one of the gap flags is for an untracked measure.
    """
    untracked_measures = [
        name for name in LAPSE_MEASURES if name not in TRACKED_MEASURES
    ]
    tracked, untracked = (
        measure_compliance(tables.spark, tables.data_dir, year=year, measures=measures)
        for measures in (TRACKED_MEASURES, untracked_measures)
    )
    met_count = row_sum(
        [flag(F.col(f"gap_{name}") == MET) for name in TRACKED_MEASURES]
    )
    tracked_with_ratio = tracked.withColumn(
        "compliance_ratio", safe_ratio(met_count, "eligible")
    )
    return tracked_with_ratio.join(untracked, "person_id", "full").select(
        "person_id", "compliance_ratio", *GAP_COLUMNS
    )
