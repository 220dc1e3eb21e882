"""Claim feed review jobs: cohort extracts, spend analysis and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.numeric import sum_money, safe_ratio, sum_or_zero
from cohortkit.operators.joins import LookupTable
from cohortkit.operators.profile import describe, null_profile
from cohortkit.operators.quantiles import QUARTILES
from cohortkit.operators.ranking import rank_pct, running_totals
from cohortkit.plans.claims import PAID, filter_paid_lines
from cohortkit.plans.membership import is_active, with_clean_ids
from cohortkit.plans.periods import ACTIVITY_PERIOD, MEMBERSHIP_MONTH
from cohortkit.runtime import materialize
from cohortkit.sources.sql import run_sql
from cohortkit.sources.tables import Tables, read_table
from cohortkit.sources.workspace import Workspace

EXTRACT_QUERY = """
    SELECT line_id, claim_id, member_id, service_date,
           trim(procedure_code) AS procedure_code, trim(diagnosis_code) AS diagnosis_code, double(paid) AS paid
    FROM {claim_lines}
    WHERE status IN (:statuses) AND service_date BETWEEN :first_day AND :last_day
"""


def cohort_claim_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    members: DataFrame | None = None,
    month: Period = MEMBERSHIP_MONTH,
    period: Period = ACTIVITY_PERIOD,
    statuses: Sequence[str] = (PAID,),
    query: str = EXTRACT_QUERY,
    output: str | None = None,
) -> DataFrame:
    """Extract and save the distinct claim lines for a member cohort using a parameterised SQL query.

    ``members`` is a DataFrame of any size with a ``member_id`` column and defaults to members active in ``month``.
    A rerun with the same ``output``, inputs and settings reuses the saved extract.
    """
    tables = Tables(spark, data_dir)
    cohort_df = (
        tables["enrollment"].where(is_active(month)) if members is None else members
    )
    cohort_ids = LookupTable(
        with_clean_ids(cohort_df).select("member_id").distinct(), "member_id"
    )
    params = {
        "statuses": list(statuses),
        "first_day": period.first,
        "last_day": period.last,
    }

    def build_extract() -> DataFrame:
        return cohort_ids.join(
            run_sql(spark, query, params, claim_lines=tables["claim_lines"]).distinct(),
            "left_semi",
        )

    cohort_fingerprint = tuple(
        cohort_ids.table.agg(F.count("*"), F.bit_xor(F.xxhash64("member_id"))).first()
    )
    dependencies = tables.signature("claim_lines"), query, params, cohort_fingerprint
    return Workspace(spark, output).stage("claim_extract", dependencies, build_extract)


def unenrolled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid claims for each member ID with no enrolment span, for review before building features."""
    tables = Tables(spark, data_dir)
    lines_df = (
        tables["claim_lines"]
        .where(F.col("status") == PAID)
        .select("line_id", "member_id", "service_date", "paid")
    )
    enrolled_ids = LookupTable(
        with_clean_ids(tables["enrollment"]).select("member_id").distinct(), "member_id"
    )
    if enrolled_ids.is_small:
        unmatched_df = enrolled_ids.join(lines_df, "left_anti").distinct()
    else:
        # Duplicate lines all get the same salt, so deduplicate before the shuffle join.
        unmatched_df = enrolled_ids.join(lines_df.distinct(), "left_anti")
    return unmatched_df.groupBy("member_id").agg(
        F.count("*").alias("lines"),
        sum_money("paid").alias("plan_paid"),
        F.min("service_date").alias("first_service"),
        F.max("service_date").alias("last_service"),
    )


def spend_concentration(
    spark: SparkSession, data_dir: str, *, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Compute each member's plan spend, percentile rank and cumulative share of total spend (highest spend first)."""
    lines_df = filter_paid_lines(
        read_table(spark, data_dir, "claim_lines"), period
    ).select("line_id", "member_id", "paid")
    spend_df = materialize(
        lines_df.distinct().groupBy("member_id").agg(sum_or_zero("paid").alias("paid"))
    )
    return running_totals(
        rank_pct(spend_df, "paid"), ["paid"], [F.desc("paid"), "member_id"]
    ).select(
        "member_id",
        F.col("paid").cast("double").alias("plan_paid"),
        "percentile",
        F.col("running_paid").cast("double"),
        safe_ratio("running_paid", "total_paid").alias("running_share"),
    )


def claim_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the paid amount per procedure, over all paid lines."""
    lines_df = (
        read_table(spark, data_dir, "claim_lines")
        .where(
            (F.col("status") == PAID)
            & F.col("paid").isNotNull()
            & F.col("procedure_code").isNotNull()
        )
        .select("line_id", F.trim("procedure_code").alias("procedure_code"), "paid")
        .distinct()
    )
    rename_map = {"n": "lines", "min_value": "min_paid", "max_value": "max_paid"}
    return describe(lines_df, "paid", ["procedure_code"]).withColumnsRenamed(rename_map)


def approximate_claim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw claim feed by month using sketches, in a single pass with minimal shuffle.

    Distinct counts have a standard error of about 0.8%, and quartiles have a rank error of at most 0.1%.
    """

    def estimate_distinct_count(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), 14))

    quartiles = F.percentile_approx(
        F.col("paid").cast("double"), list(QUARTILES.values()), 1_000
    )
    return (
        read_table(spark, data_dir, "claim_lines")
        .where(F.col("service_date").isNotNull())
        .groupBy(F.trunc("service_date", "month").alias("service_month"))
        .agg(
            F.count("*").alias("lines"),
            estimate_distinct_count("member_id").alias("members"),
            estimate_distinct_count("claim_id").alias("claims"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def claim_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in each claim feed column to detect fields that are no longer populated."""
    return null_profile(read_table(spark, data_dir, "claim_lines"))
