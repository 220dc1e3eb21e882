"""Evaluation of the supplied lapse score and exports of scored members by market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.rowwise import flag, null_safe_isin
from cohortkit.functions.text import clean_id, clean_text, safe_folder_name
from cohortkit.operators import evaluation
from cohortkit.operators.aggregate import conditional_distinct, with_overall_group
from cohortkit.operators.checks import DataCheckError
from cohortkit.operators.cleaning import project
from cohortkit.operators.joins import lookup_join, union_periods
from cohortkit.operators.profile import density, key_counts
from cohortkit.operators.quantiles import bin_fixed
from cohortkit.operators.ranking import assign_deciles, deduplicate_by_key
from cohortkit.plans.extract import (
    KEY,
    all_records,
    load_labelled_records,
    is_plan_year,
)
from cohortkit.plans.membership import get_latest_spans, with_clean_ids
from cohortkit.plans.periods import CURRENT_YEAR, SCORING_YEAR
from cohortkit.runtime import materialize, run_concurrently
from cohortkit.sources.delimited import read_csv
from cohortkit.sources.tables import read_table
from cohortkit.sources.workspace import Workspace

SCORE = "prior_score"
CUTOFFS = (0.19, 0.5, 0.77, 0.81)
BROKER_CHANNELS = ("AGENCY", "EXCHANGE", "PARTNER")

# Risk band labels, and the inclusive upper decile of every band except "Low".
BANDS = ("High", "Medium", "Low")
BAND_UPPER_DECILES = (3, 7)

# Columns in the per-market exports, mapped to their display headers.
DISPLAY_NAMES = {
    "member_id": "Member ID",
    "full_name": "Member Name",
    "market": "Market",
    "county": "County",
    "contract": "Contract",
    "tenure_months": "Tenure (months)",
    "broker": "Sold by Broker",
    SCORE: "Lapse Score",
    "decile": "Decile",
    "band": "Risk Band",
}


def risk_band() -> Column:
    """Map the ``decile`` column to a risk band."""
    return bin_fixed("decile", BAND_UPPER_DECILES, BANDS)


def get_lapse_outcomes(enrollment: DataFrame) -> DataFrame:
    """Return the ``outcome`` per cleaned member ID, where known: 1 if any of its spans lapsed, otherwise 0."""
    spans = with_clean_ids(enrollment.where(F.col("lapsed_later").isin(0, 1)))
    return spans.groupBy("member_id").agg(F.max("lapsed_later").alias("outcome"))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gains table of lapsed members captured by each risk decile."""
    return evaluation.gains_table(
        load_labelled_records(spark, data_dir), SCORE, "lapsed", KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return evaluation.roc_curve(load_labelled_records(spark, data_dir), SCORE, "lapsed")


def roc_auc_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC by plan year and market, including an overall ``(all)`` market."""
    records = with_overall_group(load_labelled_records(spark, data_dir), "market")
    return evaluation.roc_auc(records, SCORE, "lapsed", ["plan_year", "market"])


def mean_roc_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean ROC curve across markets, with a standard deviation band."""
    return evaluation.mean_roc(
        load_labelled_records(spark, data_dir), SCORE, "lapsed", "market"
    )


def classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1, predicting a lapse when score >= ``threshold``."""
    scored = load_labelled_records(spark, data_dir).dropna(subset=[SCORE])
    predictions = scored.withColumn("predicted", flag(F.col(SCORE) >= threshold))
    return evaluation.classification_report(predictions, "predicted", "lapsed")


def decile_threshold_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    cutoffs: Sequence[float] = CUTOFFS,
) -> DataFrame:
    """Summarise a year's scores by decile, counting the records each candidate cutoff would flag."""
    records = all_records(spark, data_dir).where(is_plan_year(year)).select(KEY, SCORE)
    return evaluation.threshold_summary(
        assign_deciles(records, SCORE, KEY), SCORE, cutoffs
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of the score per plan year, to check for population drift."""
    return density(all_records(spark, data_dir), SCORE, ["plan_year"])


def retention_call_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    size: int = 600,
    batch: int = 1,
) -> DataFrame:
    """Return one batch of the retention call list, paginated by descending score from batch 1.

    The year's records are deduplicated by person, keeping the highest score, so nobody is called twice.
    """
    scored = (
        all_records(spark, data_dir).where(is_plan_year(year)).dropna(subset=[SCORE])
    )
    order_by = [F.desc(SCORE), KEY]
    persons = deduplicate_by_key(
        scored.select(KEY, "person_id", "market", SCORE), "person_id", order_by
    )
    return persons.orderBy(*order_by).offset((batch - 1) * size).limit(size)


def score_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SCORING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Compute gains for a year's scores against later lapses. Deciles are assigned before joining outcomes.

    Writes the records with a known outcome to the ``matched_records`` table.
    """
    outcomes = get_lapse_outcomes(read_table(spark, data_dir, "enrollment"))
    records = materialize(
        lookup_join(
            _load_banded_records(spark, data_dir, year).drop("special_needs"),
            outcomes,
            "member_id",
        )
    )
    Workspace(spark, output).save("matched_records", records.dropna(subset=["outcome"]))
    return evaluation.gains_by_decile(records, "outcome").drop("expected")


def lapse_score_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SCORING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Export members with their score, risk band and latest enrollment, excluding special needs plans.

    Writes ``combined_list``, validates its member IDs by checksum, and writes ``market_lists`` partitioned
    by market. Reports row and distinct member counts before and after the enrollment join.
    """
    candidates = _load_delivery_records(spark, data_dir, year)
    delivery = materialize(
        _join_latest_enrollment(candidates, read_table(spark, data_dir, "enrollment"))
    )
    workspace = Workspace(spark, output)

    def export_and_verify_combined_list() -> None:
        path = workspace.export("combined_list", delivery)
        exported = read_csv(
            spark, path, {"member_id": "string"}, trim=False, multiline=True
        )
        if _compute_id_checksum(exported) != _compute_id_checksum(delivery):
            raise DataCheckError(
                f"the member ids in {path} don't read back as they were written"
            )

    market_lists = project(delivery, list(DISPLAY_NAMES), rename=DISPLAY_NAMES)
    market_lists = market_lists.withColumn(
        "market_folder", safe_folder_name(DISPLAY_NAMES["market"])
    )
    join_counts = {
        "before": key_counts(candidates, "member_id"),
        "after": key_counts(delivery, "member_id"),
    }
    run_concurrently(
        spark,
        export_and_verify_combined_list,
        lambda: workspace.export("market_lists", market_lists, by=["market_folder"]),
        lambda: workspace.report(matching=union_periods(join_counts, "matching")),
    )
    return delivery


def county_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = SCORING_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Aggregate delivered members by county: distinct counts per risk band and overall, and mean tenure.

    Exports ``county_summaries`` as CSV, partitioned by market.
    """
    delivery = _join_latest_enrollment(
        _load_delivery_records(spark, data_dir, year),
        read_table(spark, data_dir, "enrollment"),
    )
    count_conditions = {
        **{f"{band.lower()}_members": F.col("band") == band for band in BANDS},
        "members": F.lit(True),
    }
    tenure_exprs = {
        "months": F.col("tenure_months"),
        "with_tenure": flag(F.col("tenure_months").isNotNull()),
    }
    with_location = delivery.dropna(subset=["market", "county"])
    summary = materialize(
        conditional_distinct(
            with_location,
            ["market", "county"],
            "member_id",
            count_conditions,
            tenure_exprs,
        ).select(
            "market",
            "county",
            *count_conditions,
            F.try_divide("months", "with_tenure").alias("mean_tenure"),
        )
    )
    export_df = summary.withColumn("market_folder", safe_folder_name("market"))
    Workspace(spark, output).export("county_summaries", export_df, by=["market_folder"])
    return summary


def _load_banded_records(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    records = all_records(spark, data_dir).where(is_plan_year(year))
    scores = records.select(
        KEY, clean_id("member_id").alias("member_id"), "special_needs", SCORE
    )
    return assign_deciles(scores, SCORE, KEY).withColumn("band", risk_band())


def _load_delivery_records(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Load the year's records, assigning deciles over the full population before excluding special needs plans."""
    return _load_banded_records(spark, data_dir, year).where(
        F.col("special_needs") == "N"
    )


def _join_latest_enrollment(records: DataFrame, enrollment: DataFrame) -> DataFrame:
    member_details = get_latest_spans(with_clean_ids(enrollment), "member_id").select(
        "member_id",
        "full_name",
        clean_text("market").alias("market"),
        "county",
        "contract",
        "tenure_months",
        null_safe_isin(clean_text("sales_channel"), BROKER_CHANNELS).alias("broker"),
    )
    return lookup_join(records, member_details, "member_id", "inner").select(
        KEY, *member_details.columns, SCORE, "decile", "band"
    )


def _compute_id_checksum(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.crc32("member_id").cast("decimal(20,0)"))
    ).first()
