"""Per-member features from medical claims and pharmacy fills.

The data is skewed: one pooled account holds a large share of all claim lines. These jobs avoid shuffling lines by
member: they deduplicate by line id, count distinct claims with a two-stage aggregation keyed first by claim, and
count distinct days with bitmaps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import Period
from cohortkit.functions.numeric import sum_money
from cohortkit.functions.rowwise import flag, recode, row_sum
from cohortkit.functions.text import like_clean, slice_text
from cohortkit.operators.aggregate import conditional_sums
from cohortkit.plans.periods import ACTIVITY_PERIOD, ASSESSMENT_PERIOD
from cohortkit.sources.tables import Tables, read_table

PAID, DENIED = "P", "D"
CODE_COLUMNS = (
    "procedure_code",
    "diagnosis_code",
    "place_code",
    "provider_type",
    "specialty",
)
SERVICE_CATEGORIES = (
    "emergency",
    "primary_care",
    "specialist",
    "inpatient",
    "preventive",
    "behavioral",
)
NETWORKS = {"Y": "in", "N": "out"}
DRUG_TIERS = range(1, 7)
DRUG_CODE_LENGTH = 10

# Maps each flag column to the code sets that trigger it.
CODE_SET_FLAGS = {
    "trauma": ("trauma",),
    "mental_health": ("depression", "anxiety", "conduct", "dissociation"),
    "addiction": ("alcohol", "tobacco", "substance"),
    "phone_visit": ("phone_visit",),
    "care_management": ("care_management",),
}

# Maps each visit count column to a LIKE pattern for procedure group titles.
VISIT_TITLE_PATTERNS = {"lab_visits": "%laboratory%", "dental_visits": "%dental%"}


def filter_paid_lines(claim_lines: DataFrame, period: Period) -> DataFrame:
    """Return paid claim lines with a service date in the period, without deduplicating.

    Adds ``member_share``, the sum of copay, coinsurance and deductible, which is null if any of them is null.
    """
    lines = claim_lines.where(
        (F.col("status") == PAID) & period.contains("service_date")
    )
    return lines.withColumn(
        "member_share", row_sum(["copay", "coinsurance", "deductible"], skip_null=False)
    )


def filter_paid_fills(pharmacy_fills: DataFrame, period: Period) -> DataFrame:
    """Return paid fills in the period, without deduplicating. Adds a ``drug`` code that ignores dosage form."""
    fills = pharmacy_fills.where(
        (F.col("status") == PAID) & period.contains("fill_date")
    )
    return fills.withColumn("drug", slice_text("product_code", 0, DRUG_CODE_LENGTH))


def label_lines(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add each line's service ``categories`` and ``code_sets`` as arrays, which may contain duplicates.

    A category of kind ``pair`` must match both the procedure and the diagnosis code. No shuffle of the claim
    lines is needed as long as the code lists are under Spark's broadcast threshold.
    """
    kinds = ("service", "pair", "flag")
    labelled = lines
    for column in CODE_COLUMNS:
        by_code = code_lists.where(
            (F.col("field") == column) & F.col("kind").isin(*kinds)
        ).groupBy("code")
        label_aggs = (
            F.collect_set(F.when(F.col("kind") == kind, F.col("label")))
            for kind in kinds
        )
        lookup = by_code.agg(*label_aggs).toDF(
            f"listed_{column}", *(f"{kind}_{column}" for kind in kinds)
        )
        labelled = labelled.join(
            lookup, F.trim(column) == F.col(f"listed_{column}"), "left"
        )

    def get_label_arrays(
        kind: str, columns: Sequence[str] = CODE_COLUMNS
    ) -> list[Column]:
        return [F.coalesce(f"{kind}_{column}", F.array()) for column in columns]

    pair_categories = F.array_intersect(
        *get_label_arrays("pair", ("procedure_code", "diagnosis_code"))
    )
    return labelled.select(
        *lines.columns,
        F.concat(*get_label_arrays("service"), pair_categories).alias("categories"),
        F.concat(*get_label_arrays("flag")).alias("code_sets"),
    )


def in_code_sets(names: Sequence[str]) -> Column:
    """Return a predicate for labelled lines with a code in any of the given code sets."""
    return F.arrays_overlap("code_sets", F.lit(list(names)))


def flag_lines_by_procedure_group(
    lines: DataFrame,
    code_lists: DataFrame,
    title_patterns: Mapping[str, str] = VISIT_TITLE_PATTERNS,
) -> DataFrame:
    """Add one boolean column per pattern, true if any of the line's procedure group titles match it."""
    groups = code_lists.where(F.col("kind") == "group").selectExpr(
        "code AS listed_code", "label AS group_id"
    )
    group_titles = code_lists.where(F.col("kind") == "title").selectExpr(
        "code AS group_id", "label AS title"
    )
    flag_aggs = (
        F.bool_or(like_clean("title", pattern)).alias(name)
        for name, pattern in title_patterns.items()
    )
    procedure_flags = (
        groups.join(group_titles, "group_id").groupBy("listed_code").agg(*flag_aggs)
    )
    return lines.withColumn("listed_code", F.trim("procedure_code")).join(
        procedure_flags, "listed_code", "left"
    )


def utilization_by_category(
    spark: SparkSession, data_dir: str, *, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Aggregate claims, visit days and paid amounts by member and service category. Categories can overlap."""
    tables = Tables(spark, data_dir)
    return (
        label_lines(
            filter_paid_lines(tables["claim_lines"], period), tables["code_lists"]
        )
        .select(
            *_UTILIZATION_COLUMNS,
            F.explode(F.array_distinct("categories")).alias("category"),
        )
        .distinct()
        .groupBy("member_id", "category")
        .agg(*_utilization_aggregates(period))
    )


def medical_cost_by_network(
    spark: SparkSession, data_dir: str, *, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Aggregate each member's claims, visit days and cost for in-network, out-of-network and ``all`` lines."""
    networks = recode(
        "in_network",
        {code: F.lit(["all", name]) for code, name in NETWORKS.items()},
        F.lit(["all"]),
    )
    return (
        filter_paid_lines(read_table(spark, data_dir, "claim_lines"), period)
        .select(*_UTILIZATION_COLUMNS, "in_network", "deductible")
        .distinct()
        .withColumn("network", F.explode(networks))
        .groupBy("member_id", "network")
        .agg(
            *_utilization_aggregates(period),
            sum_money("deductible").alias("deductible_paid"),
            row_sum([F.sum("paid"), F.sum("member_share")])
            .cast("double")
            .alias("total_cost"),
        )
    )


def claim_features(
    spark: SparkSession, data_dir: str, *, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Build one row per member with visit days by category, ``medical_cost`` and code set flags, in a single scan."""
    tables = Tables(spark, data_dir)
    visit_conditions = {
        f"{name}_visits": F.array_contains("categories", name)
        for name in SERVICE_CATEGORIES
    }
    flags = {
        name: flag(in_code_sets(code_sets))
        for name, code_sets in CODE_SET_FLAGS.items()
    }
    derived_columns = {
        **visit_conditions,
        "medical_cost": row_sum(["paid", "member_share"]),
        **flags,
    }
    lines = label_lines(
        filter_paid_lines(tables["claim_lines"], period), tables["code_lists"]
    ).withColumns(derived_columns)
    return (
        lines.select("line_id", "member_id", "service_date", *derived_columns)
        .distinct()
        .groupBy("member_id")
        .agg(
            *(
                period.count_days("service_date", name).alias(name)
                for name in visit_conditions
            ),
            sum_money("medical_cost").alias("medical_cost"),
            *(F.max(name).alias(name) for name in flags),
        )
    )


def count_visit_days(
    claim_lines: DataFrame, code_lists: DataFrame, period: Period, category: str
) -> DataFrame:
    """Compute ``<category>_visits`` for members with a visit. Counts distinct days, so needs no deduplication."""
    lines = label_lines(filter_paid_lines(claim_lines, period), code_lists).where(
        F.array_contains("categories", category)
    )
    return lines.groupBy("member_id").agg(
        period.count_days("service_date").alias(f"{category}_visits")
    )


def procedure_group_visits(
    spark: SparkSession, data_dir: str, *, period: Period = ASSESSMENT_PERIOD
) -> DataFrame:
    """Count each member's laboratory and dental visit days by matching procedure group titles."""
    tables = Tables(spark, data_dir)
    lines = filter_paid_lines(tables["claim_lines"], period).select(
        "member_id", "service_date", "procedure_code"
    )
    matched_lines = flag_lines_by_procedure_group(lines, tables["code_lists"]).where(
        " OR ".join(VISIT_TITLE_PATTERNS)
    )
    visit_aggs = (
        period.count_days("service_date", name).alias(name)
        for name in VISIT_TITLE_PATTERNS
    )
    return matched_lines.groupBy("member_id").agg(*visit_aggs)


def code_set_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ACTIVITY_PERIOD,
    flags: Mapping[str, Sequence[str]] = CODE_SET_FLAGS,
) -> DataFrame:
    """For each member with paid claims, flag whether any line matches the given code sets, which may overlap."""
    tables = Tables(spark, data_dir)
    lines = label_lines(
        filter_paid_lines(tables["claim_lines"], period), tables["code_lists"]
    )
    flag_aggs = (
        F.max(flag(in_code_sets(code_sets))).alias(name)
        for name, code_sets in flags.items()
    )
    return lines.groupBy("member_id").agg(*flag_aggs)


def pharmacy_tier_features(
    spark: SparkSession, data_dir: str, *, period: Period = ACTIVITY_PERIOD
) -> DataFrame:
    """Aggregate each member's paid fills and distinct drugs, plus fills and plan spend by drug tier."""
    tier_conditions = {f"tier{tier}": F.col("tier") == tier for tier in DRUG_TIERS}
    return (
        filter_paid_fills(read_table(spark, data_dir, "pharmacy_fills"), period)
        .select("fill_id", "member_id", "drug", "tier", "plan_paid", "member_paid")
        .distinct()
        .groupBy("member_id")
        .agg(
            F.count("*").alias("fills"),
            F.count_distinct("drug").alias("distinct_products"),
            sum_money("plan_paid").alias("plan_paid"),
            sum_money("member_paid").alias("member_paid"),
            *conditional_sums(tier_conditions, "plan_paid", "fills", "paid"),
        )
    )


_UTILIZATION_COLUMNS = (
    "line_id",
    "member_id",
    "claim_id",
    "service_date",
    "paid",
    "member_share",
)


def _utilization_aggregates(period: Period) -> list[Column]:
    return [
        F.count_distinct("claim_id").alias("claims"),
        period.count_days("service_date").alias("visits"),
        sum_money("paid").alias("plan_paid"),
        sum_money("member_share").alias("member_paid"),
    ]
