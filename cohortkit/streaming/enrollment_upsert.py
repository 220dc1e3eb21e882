"""Upsert each person's latest enrolment as new spans and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import clean_id
from cohortkit.sources.workspace import Workspace
from cohortkit.streaming.feed import UpsertTable, read_feed

SPAN_COLUMNS = (
    "span_id",
    "member_id",
    "status",
    "contract",
    "plan_id",
    "eff_date",
    "term_date",
)


def get_latest_enrolment(spans: DataFrame) -> DataFrame:
    """Return each person's span with the latest ``eff_date``, breaking ties by highest ``span_id``.

    Accepts batch or streaming input. The maximum covers all spans seen, so late or duplicate older spans have no effect.
    """
    cleaned = spans.withColumn("member_id", clean_id("member_id"))
    latest_span = F.max_by(F.struct(*SPAN_COLUMNS), F.struct("eff_date", "span_id"))
    return (
        cleaned.groupBy("person_id")
        .agg(latest_span.alias("span"))
        .select("person_id", "span.*")
    )


def update_latest_enrolment(
    spark: SparkSession,
    feed_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest enrolment files added since the last run with this ``output`` and return the updated table."""
    table = UpsertTable(Workspace(spark, output), ["person_id"])
    table.follow(
        get_latest_enrolment(read_feed(spark, feed_dir, "enrollment", files_per_batch))
    ).awaitTermination()
    return table.read()
