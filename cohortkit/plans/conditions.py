"""Per-member condition features: condition flags and rollups by severity and body system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.rowwise import flag
from cohortkit.operators.reshape import pivot_flags
from cohortkit.sources.tables import Tables

CONDITION_CODES = tuple(f"C{number:02d}" for number in range(1, 89))
REPORTED_SYSTEMS = ("cancer", "heart", "lungs", "mental")

# A member is high-need if either their critical or their total condition count exceeds its threshold.
MAX_CRITICAL = 1
MAX_TOTAL = 5


def condition_flags(
    spark: SparkSession, data_dir: str, *, codes: Sequence[str] = CONDITION_CODES
) -> DataFrame:
    """Pivot conditions into one 0/1 column per code for every member with a current record."""
    return pivot_flags(
        _get_current_conditions(Tables(spark, data_dir)),
        "member_id",
        "condition_code",
        codes,
    )


def condition_burden(
    spark: SparkSession,
    data_dir: str,
    *,
    systems: Sequence[str] = REPORTED_SYSTEMS,
    counted: Sequence[str] = ("critical", "chronic"),
) -> DataFrame:
    """Count each member's current conditions and affected body systems, and flag high-need members.

    ``counted`` lists the severities included in ``total``.
    """
    tables = Tables(spark, data_dir)

    def has_severity(*labels: str) -> Column:
        return F.bool_or((F.col("kind") == "severity") & F.col("label").isin(*labels))

    code_lookup = (
        tables["code_lists"]
        .where(F.col("kind").isin("severity", "system"))
        .groupBy(F.col("code").alias("condition_code"))
        .agg(
            has_severity("critical").alias("is_critical"),
            has_severity(*counted).alias("is_counted"),
            F.collect_set(F.when(F.col("kind") == "system", F.col("label"))).alias(
                "code_systems"
            ),
        )
    )
    critical_count = F.count_if("is_critical")
    total_count = F.count_if("is_counted")
    # The size of each member's collected set is bounded by the size of the code list.
    affected_systems = F.array_distinct(F.flatten(F.collect_set("code_systems")))
    return (
        _get_current_conditions(tables)
        .select("member_id", "condition_code")
        .distinct()
        .join(code_lookup, "condition_code", "left")
        .groupBy("member_id")
        .agg(
            critical_count.alias("critical"),
            total_count.alias("total"),
            flag((critical_count > MAX_CRITICAL) | (total_count > MAX_TOTAL)).alias(
                "high_need"
            ),
            F.array_size(affected_systems).cast("bigint").alias("systems"),
            *(
                flag(F.array_contains(affected_systems, name)).alias(name)
                for name in systems
            ),
        )
    )


def _get_current_conditions(tables: Tables) -> DataFrame:
    return tables["member_conditions"].where(F.col("record_type") == "0")
