"""Member feature mart: one model-ready row per active person, built identically for training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.operators.checks import check_table, assert_unique_key
from cohortkit.operators.joins import attach_features
from cohortkit.plans.claims import SERVICE_CATEGORIES, claim_features, filter_paid_fills
from cohortkit.plans.conditions import condition_burden
from cohortkit.plans.contacts import contact_counts
from cohortkit.plans.membership import active_members
from cohortkit.plans.periods import ACTIVITY_PERIOD, MEMBERSHIP_MONTH
from cohortkit.plans.quality import GAP, MET, NOT_ELIGIBLE, measure_compliance
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

MART_TABLES = (
    "enrollment",
    "claim_lines",
    "code_lists",
    "pharmacy_fills",
    "member_conditions",
    "member_measures",
    "contacts",
)
VISIT_FEATURES = tuple(f"{category}_visits" for category in SERVICE_CATEGORIES)
HEALTH_FLAGS = ("trauma", "mental_health", "addiction", "high_need")
GAP_FLAGS = ("gap_breast_screen", "gap_colon_screen", "gap_statin_refills")
MART_FEATURES = (
    "age",
    "tenure_months",
    "facility_miles",
    "has_pcp",
    *VISIT_FEATURES,
    "medical_cost",
    *HEALTH_FLAGS,
    "distinct_products",
    "calls",
    "grievances",
    "eligible",
    "gaps",
    *GAP_FLAGS,
)
ALLOWED_VALUES = {
    **dict.fromkeys(("has_pcp", *HEALTH_FLAGS), (0, 1)),
    **dict.fromkeys(GAP_FLAGS, (GAP, MET, NOT_ELIGIBLE)),
}


def member_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    month: Period = MEMBERSHIP_MONTH,
    period: Period = ACTIVITY_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Build claim, drug, condition, contact and measure features over ``period`` per person active in ``month``.

    Writes the ``mart`` table. Rerunning with the same ``output`` resumes from the last completed stage.
    """
    workspace = Workspace(spark, output)
    return workspace.save(
        "mart", build_staged_mart(Tables(spark, data_dir), workspace, month, period)
    )


def build_staged_mart(
    tables: Tables, workspace: Workspace, month: Period, period: Period
) -> DataFrame:
    """Build the mart in two resumable stages and validate it.

    The utilization stage is by far the largest scan and doesn't depend on ``month``, so training and scoring share it.
    """

    def stage_utilization() -> DataFrame:
        return workspace.stage(
            "utilization",
            (tables.signature("claim_lines", "code_lists"), period),
            lambda: claim_features(tables.spark, tables.data_dir, period=period),
        )

    dependencies = tables.signature(*MART_TABLES), month, period
    mart = workspace.stage(
        "mart",
        dependencies,
        lambda: _join_feature_blocks(tables, stage_utilization(), month, period),
    )
    check_table(mart, key="person_id", allowed=ALLOWED_VALUES)
    return mart


def _join_feature_blocks(
    tables: Tables, utilization: DataFrame, month: Period, period: Period
) -> DataFrame:
    """Join the feature blocks to active members, checking join key uniqueness to keep one row per person."""
    spark, data_dir = tables.spark, tables.data_dir
    fills = filter_paid_fills(tables["pharmacy_fills"], period)
    feature_blocks = {
        "utilization": utilization,
        "conditions": condition_burden(spark, data_dir).select(
            "member_id", "high_need"
        ),
        "drugs": fills.groupBy("member_id").agg(
            F.count_distinct("drug").alias("distinct_products")
        ),
        "contacts": contact_counts(tables["contacts"], period),
    }
    measure_defaults = {
        "eligible": 0,
        "gaps": 0,
        **dict.fromkeys(GAP_FLAGS, NOT_ELIGIBLE),
    }
    measures = measure_compliance(spark, data_dir, year=period.last.year).select(
        "person_id", *measure_defaults
    )
    persons = (
        active_members(spark, data_dir, month=month)
        .join(assert_unique_key(measures, "person_id", "measures"), "person_id", "left")
        .fillna(measure_defaults)
    )
    return attach_features(persons, feature_blocks, "member_id").select(
        "person_id", "member_id", *MART_FEATURES
    )
