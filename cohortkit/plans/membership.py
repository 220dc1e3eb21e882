"""Membership jobs: active members, crosstabs, membership movement and the member ID audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.numeric import safe_ratio
from cohortkit.functions.rowwise import flag, recode, replace_values
from cohortkit.functions.text import clean_id, clean_text, is_present
from cohortkit.operators.aggregate import ALL, value_counts
from cohortkit.operators.joins import union_all
from cohortkit.operators.profile import audit_keys
from cohortkit.operators.ranking import deduplicate_by_key
from cohortkit.operators.reshape import crosstab_margins
from cohortkit.plans.periods import MEMBERSHIP_MONTH, PRIOR_YEAR_MONTH
from cohortkit.runtime import map_concurrently, materialize
from cohortkit.sources.tables import Tables, read_table

# Sentinel values the source systems use when a member has no primary care physician.
MISSING_PHYSICIAN_VALUES = ("", "NULL")

# Row key columns per feed. Rows that match on member_id and these columns are exact duplicates.
ROW_KEY_COLUMNS = {
    "claim_lines": ("line_id",),
    "pharmacy_fills": ("fill_id",),
    "member_conditions": ("condition_code", "record_type"),
    "contacts": ("case_id",),
    "member_years": ("record_id",),
}


def get_latest_spans(spans: DataFrame, key: str) -> DataFrame:
    """Return the latest span per key by ``eff_date``. Nulls rank as oldest, and the highest ``span_id`` breaks ties."""
    return deduplicate_by_key(
        spans, key, [F.desc_nulls_last("eff_date"), F.desc("span_id")]
    )


def with_clean_ids(df: DataFrame) -> DataFrame:
    """Clean ``member_id`` and drop rows where the result is null."""
    return df.withColumn("member_id", clean_id("member_id")).dropna(
        subset=["member_id"]
    )


def has_medical_coverage(month: Period) -> Column:
    """Return a predicate for spans with medical coverage for the entire month."""
    return (F.col("product") == "MA") & month.covered_by("eff_date", "term_date")


def is_active(month: Period) -> Column:
    """Return a predicate for spans with active status and medical coverage for the entire month."""
    return (F.col("status") == "Active") & has_medical_coverage(month)


def has_physician() -> Column:
    """Return a predicate for rows where ``pcp_name`` is neither null nor a missing-value sentinel."""
    return is_present(F.trim("pcp_name"), MISSING_PHYSICIAN_VALUES)


def active_members(
    spark: SparkSession, data_dir: str, *, month: Period = MEMBERSHIP_MONTH
) -> DataFrame:
    """Return one row per person enrolled for the entire month, as the base table for feature joins."""
    spans = read_table(spark, data_dir, "enrollment").where(is_active(month))
    return get_latest_spans(spans, "person_id").select(
        "person_id",
        "span_id",
        clean_id("member_id").alias("member_id"),
        "contract",
        "eff_date",
        "term_date",
        "age",
        "tenure_months",
        replace_values("facility_miles", {0.0: 1.0}).alias("facility_miles"),
        flag(has_physician()).alias("has_pcp"),
        recode("gender", {"M": 1, "F": 0}).alias("male"),
    )


def membership_movement(
    spark: SparkSession,
    data_dir: str,
    *,
    before: Period = PRIOR_YEAR_MONTH,
    after: Period = MEMBERSHIP_MONTH,
) -> DataFrame:
    """Classify each person active in either month as ``stayed``, ``joined`` or ``left``."""
    spans = read_table(spark, data_dir, "enrollment")
    active_ids = [
        spans.where(is_active(month)).select("person_id").distinct()
        for month in (before, after)
    ]
    before_ids, after_ids = map_concurrently(spark, materialize, active_ids)
    cohorts = {
        "stayed": before_ids.intersect(after_ids),
        "joined": after_ids.subtract(before_ids),
        "left": before_ids.subtract(after_ids),
    }
    return union_all(
        persons.withColumn("movement", F.lit(movement))
        for movement, persons in cohorts.items()
    )


def membership_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans and persons by contract and sales channel, with totals and each channel's share of contract spans."""
    spans = read_table(spark, data_dir, "enrollment").select(
        "span_id",
        "person_id",
        "contract",
        clean_text("sales_channel").alias("sales_channel"),
    )
    crosstab = crosstab_margins(
        spans.distinct(), "contract", "sales_channel", distinct="person_id"
    )
    contract_totals = crosstab.where(F.col("sales_channel") == ALL).select(
        "contract", F.col("records").alias("total")
    )
    return crosstab.join(contract_totals, "contract").select(
        "contract",
        "sales_channel",
        F.col("records").alias("spans"),
        F.col("distinct_values").alias("persons"),
        safe_ratio("records", "total").alias("share"),
    )


def market_plan_mix(
    spark: SparkSession, data_dir: str, *, month: Period = MEMBERSHIP_MONTH
) -> DataFrame:
    """Compute the plan type distribution of active persons per market, including null plan types."""
    persons = get_latest_spans(
        read_table(spark, data_dir, "enrollment").where(is_active(month)), "person_id"
    )
    plan_counts = value_counts(
        persons.withColumn("market", clean_text("market")),
        "plan_type",
        ["market"],
        dropna=False,
    )
    return plan_counts.withColumnRenamed("records", "persons")


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each feed before joining: duplicate rows, missing IDs, key skew and match rate against enrollment."""
    tables = Tables(spark, data_dir)
    feeds = {
        name: tables[name].select("member_id", *key_columns)
        for name, key_columns in ROW_KEY_COLUMNS.items()
    }
    return audit_keys(feeds, tables["enrollment"], clean_id("member_id"))
