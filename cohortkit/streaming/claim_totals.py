"""Incrementally aggregate monthly claims, visit days and spend per member.

A claim line can be adjudicated or resent years after its service date and must still count exactly once. This rules
out a watermark, and streaming state would grow without bound. Ingested lines are instead stored in a Parquet table
partitioned by service month. Each batch reads only the affected partitions and recomputes only its member-months.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.numeric import sum_money
from cohortkit.plans.claims import PAID
from cohortkit.runtime import materialize
from cohortkit.sources.files import StoragePath
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming.feed import UpsertTable, read_feed

KEY_COLUMNS = ("member_id", "service_year", "service_month")

# Broadcast the member-month keys of batches up to this size to avoid shuffling unaffected stored lines.
SMALL_BATCH_LINES = 400_000

_CLAIM_KEY_COLUMNS = ("member_id", "month", "claim_id")


def filter_paid_lines(claim_lines: DataFrame) -> DataFrame:
    """Return paid lines with a service date, adding its ``month`` as yyyymm. Duplicates are kept."""
    paid_lines = claim_lines.where(
        (F.col("status") == PAID) & F.col("service_date").isNotNull()
    )
    month = F.year("service_date") * 100 + F.month("service_date")
    return paid_lines.select(
        "line_id", "claim_id", "member_id", "service_date", "paid", month.alias("month")
    )


def compute_monthly_totals(
    lines: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Aggregate :func:`filter_paid_lines` output into distinct lines, claims, visit days and spend per member-month.

    ``earlier`` lines are included only for member-months present in ``lines``. A single shuffle by claim serves both
    deduplication and claim-level aggregation.
    """
    flagged_lines = lines.withColumn("wanted", F.lit(True))
    if earlier is not None:
        flagged_lines = flagged_lines.unionByName(
            earlier.withColumn("wanted", F.lit(False))
        )
    is_affected = F.max("wanted").alias("wanted")
    claims = (
        flagged_lines.repartition(*_CLAIM_KEY_COLUMNS)
        .groupBy(*lines.columns)
        .agg(is_affected)
        .groupBy(*_CLAIM_KEY_COLUMNS)
        .agg(
            is_affected,
            F.count("*").alias("lines"),
            F.expr("bit_or(shiftleft(1L, day(service_date)))").alias("days"),
            F.sum("paid").alias("paid"),
        )
    )
    year = F.floor(F.col("month") / 100).cast("int")
    month = F.pmod("month", F.lit(100))
    return (
        claims.groupBy(
            "member_id", year.alias(KEY_COLUMNS[1]), month.alias(KEY_COLUMNS[2])
        )
        .agg(
            is_affected,
            F.sum("lines").alias("lines"),
            F.count("claim_id").alias("claims"),
            F.expr("bigint(bit_count(bit_or(days)))").alias("visits"),
            sum_money("paid").alias("plan_paid"),
        )
        .where("wanted")
        .drop("wanted")
    )


def update_monthly_totals(
    spark: SparkSession,
    feed_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest claim files added since the last run with this ``output`` and return the updated totals."""
    table = UpsertTable(Workspace(spark, output), KEY_COLUMNS)
    stream = filter_paid_lines(
        read_feed(spark, feed_dir, "claim_lines", files_per_batch)
    )
    table.follow(
        stream,
        changes=partial(_append_and_recompute_totals, f"{table.workspace.root}/lines"),
    ).awaitTermination()
    return table.read()


def _append_and_recompute_totals(ledger: str, batch: DataFrame) -> DataFrame:
    """Append the batch's new lines to the table at ``ledger`` and return totals for the affected member-months.

    Totals count distinct lines, so replaying a batch whose lines were already written is idempotent.
    Each action on a micro-batch would rescan its files, so a single pass materializes it and collects its months.
    """
    spark, metrics = batch.sparkSession, Observation()
    batch = materialize(
        batch.observe(
            metrics, F.collect_set("month").alias("months"), F.count("*").alias("lines")
        )
    )
    affected_partitions = {f"month={month}" for month in metrics.get["months"]}
    paths = [
        f"{ledger}/{name}"
        for name in StoragePath(spark, ledger).names()
        if name in affected_partitions
    ]
    existing = (
        spark.read.schema(batch.schema).option("basePath", ledger).parquet(*paths)
        if paths
        else batch.limit(0)
    )
    new_lines = (
        batch.repartition("line_id").join(existing, "line_id", "left_anti").distinct()
    )
    new_lines.hint("rebalance", "month").write.partitionBy("month").parquet(
        ledger, mode="append"
    )
    if metrics.get["lines"] <= SMALL_BATCH_LINES:
        existing = existing.join(
            F.broadcast(batch.select("member_id", "month")),
            ["member_id", "month"],
            "left_semi",
        )
    return compute_monthly_totals(batch, existing)
