"""Column groups, loaders and filters shared by jobs that read the modelling extract (``member_years``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.periods import TRAINING_YEAR
from cohortkit.sources.tables import read_table

KEY = "record_id"
ATTRIBUTES = (
    "gender",
    "plan_type",
    "market",
    "sales_channel",
    "low_income",
    "special_needs",
)
FEATURES = (
    "age",
    "tenure_months",
    "risk_score",
    "medical_cost",
    "drug_cost",
    "total_cost",
    "capitation",
    "pcp_visits",
    "specialist_visits",
    "er_visits",
    "inpatient_days",
    "lab_tests",
    "claim_count",
    "denials",
    "drug_count",
    "refills",
    "call_count",
    "complaints",
    "market_share",
    "competitors",
    "satisfaction",
    "cost_trend",
    "diabetic",
    "issued",
)
LAPSE_PREDICTORS = (
    "age",
    "tenure_months",
    "risk_score",
    "denials",
    "call_count",
    "complaints",
    "market_share",
)
SIMILARITY_FEATURES = ("age", "tenure_months", "call_count", "denials", "competitors")
OUTCOME_WEIGHTS = {
    "outcome_1": 5,
    "outcome_2": 1,
    "outcome_3": 1,
    "outcome_4": 1,
    "outcome_5": 1,
}
OUTCOMES = tuple(OUTCOME_WEIGHTS)
MAX_TENURE = 120


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all member-year records."""
    return read_table(spark, data_dir, "member_years")


def load_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records with a valid ``lapsed`` label (0 or 1)."""
    return all_records(spark, data_dir).where(F.col("lapsed").isin(0, 1))


def is_plan_year(year: int) -> Column:
    """Return a predicate for records in the given plan year."""
    return F.col("plan_year") == year


def split_by_year(training_year: int = TRAINING_YEAR) -> Column:
    """Return a column that is ``train`` for the training year and ``test`` otherwise."""
    return F.when(is_plan_year(training_year), "train").otherwise("test")


def is_train() -> Column:
    """Return a predicate for rows in the training split."""
    return F.col("split") == "train"
