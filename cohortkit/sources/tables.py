"""Schemas and readers for the health plan's source tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.files import StoragePath

SCHEMAS = {
    "enrollment": """
        span_id bigint, person_id bigint, member_id string, full_name string, eff_date date, term_date date,
        sold_on string, status string, product string, contract string, plan_id string, plan_type string,
        plan_stars string, market string, state string, county string, zip string, gender string, age int,
        tenure_months int, sales_channel string, pcp_name string, facility_miles double,
        survey_answer string, veteran_listed int, lapsed_later int""",
    "claim_lines": """
        line_id bigint, claim_id bigint, member_id string, service_date date, decision_date date,
        status string, procedure_code string, diagnosis_code string, place_code string,
        provider_type string, specialty string, in_network string, paid decimal(18,2), copay decimal(18,2),
        coinsurance decimal(18,2), deductible decimal(18,2)""",
    "pharmacy_fills": """
        fill_id bigint, member_id string, fill_date date, status string, product_code string, tier int,
        plan_paid decimal(18,2), member_paid decimal(18,2)""",
    "member_conditions": "member_id string, condition_code string, record_type string",
    "member_measures": """
        person_id bigint, measure_year int, measure_name string, numerator int, denominator int""",
    "contacts": """
        case_id bigint, member_id string, contact_ts timestamp_ntz, feed string, channel string,
        category string, parent_type string, note string""",
    "care_roster": """
        row_no bigint, person_id bigint, member_ref string, contract string, manager string, owner string,
        high_priority int, urgency double, last_contact timestamp_ntz, enrolled_on string,
        initial_done string, latest_done string, letter_1 string, letter_2 string, call_1 string,
        call_2 string, call_3 string, completed int""",
    "member_years": """
        record_id bigint, person_id bigint, member_id string, plan_year int, plan_id string, zip string,
        gender string, plan_type string, market string, sales_channel string, low_income string,
        special_needs string, age int, tenure_months int, risk_score double, medical_cost double,
        drug_cost double, total_cost double, capitation double, pcp_visits int, specialist_visits int,
        er_visits int, inpatient_days int, lab_tests int, claim_count int, denials int, drug_count int,
        refills int, call_count int, complaints int, market_share double, competitors int,
        satisfaction double, cost_trend double, diabetic int, issued int, outcome_1 int, outcome_2 int,
        outcome_3 int, outcome_4 int, outcome_5 int, prior_score double, lapsed int""",
    "code_lists": "kind string, field string, code string, label string",
    "area_census": """
        zip string, census_year int, state string, population bigint, adults bigint, households bigint,
        commuters bigint, disabled bigint, mid_earners bigint, high_earners bigint, graduates bigint,
        widowed bigint, divorced bigint, food_aid bigint, couples bigint, living_alone bigint,
        transit_users bigint""",
    "plan_changes": """
        plan_id string, plan_year int, premium double, premium_change double, deductible_change double,
        copay_change double, medical_changes int, drug_changes int, hearing_change double,
        dental_change double""",
    "measure_summary": """
        contract string, dashboard_year int, load_month int, summary_type string, special_needs string,
        domain string, measure_name string, rated int, star int, weight double, num bigint, den bigint,
        prior_num bigint, prior_den bigint, enrolled bigint, cut_2 double, cut_3 double, cut_4 double,
        cut_5 double""",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory of source tables, each a Parquet file or directory named ``<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema. NaN marks a missing value and is converted to null."""
        return _replace_nan_with_null(self._stored(name))

    def where(self, name: str, condition: Column) -> DataFrame:
        """Read the rows matching ``condition``, which must reject nulls, as a comparison does.

        Filtering before NaN replacement allows predicate pushdown to the Parquet scan for double columns.
        """
        return _replace_nan_with_null(self._stored(name).where(condition)).where(
            condition
        )

    def signature(self, *names: str) -> list[str]:
        """Return a fingerprint for each named table that changes when any of its files change."""
        return [self._location(name).signature() for name in names]

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._location(name).path)

    def _location(self, name: str) -> StoragePath:
        return StoragePath(self.spark, str(self.data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table."""
    return Tables(spark, data_dir)[name]


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
    replacements = {
        column: F.expr(f"if(isnan({column}), NULL, {column})")
        for column in double_columns
    }
    return df.withColumns(replacements) if replacements else df
