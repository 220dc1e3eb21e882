"""Tests for the feature jobs' business rules, using a small synthetic dataset with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cohortkit.plans import care, claims, conditions, lapse_scores, quality
from tests.support import assert_rows_equal
from tests.tables import write_tables


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def line(line_id: int, claim_id: int, day: date, paid: int, **overrides) -> dict:
    cost_sharing = {
        "copay": Decimal(1),
        "coinsurance": Decimal(2),
        "deductible": Decimal(4),
    }
    defaults = {
        "member_id": "A",
        "status": "P",
        "service_date": day,
        "decision_date": day,
        "paid": Decimal(paid),
    }
    return {
        "line_id": line_id,
        "claim_id": claim_id,
        **defaults,
        **cost_sharing,
        **overrides,
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    period_start = date(2020, 1, 1)
    period_end = date(2020, 6, 30)
    assessment_date = date(2018, 5, 5)
    emergency_line = line(
        1, 1, period_start, 100, place_code=" 23 ", procedure_code="E1", in_network="Y"
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        claim_lines=[
            emergency_line,
            emergency_line,
            line(
                2,
                2,
                period_start,
                20,
                place_code="23",
                diagnosis_code="D1",
                in_network="N",
                copay=None,
            ),
            line(3, 2, period_end, 3, procedure_code="W1", diagnosis_code="Z1"),
            line(
                4, 3, period_end, 40, procedure_code="W1", member_id="B", in_network="Y"
            ),
            line(5, 4, date(2020, 7, 1), 900, place_code="23", diagnosis_code="T1"),
            line(
                6,
                5,
                assessment_date,
                800,
                status="D",
                decision_date=period_start,
                procedure_code="L1",
            ),
            line(7, 6, assessment_date, 5, procedure_code="L1"),
            line(8, 7, assessment_date, 6, procedure_code="L1 "),
        ],
        code_lists=rows(
            "kind field code label",
            ("service", "place_code", "23", "emergency"),
            ("service", "procedure_code", "E1", "emergency"),
            ("service", "procedure_code", "E1", "specialist"),
            ("pair", "procedure_code", "W1", "preventive"),
            ("pair", "diagnosis_code", "Z1", "preventive"),
            ("flag", "diagnosis_code", "D1", "anxiety"),
            ("flag", "diagnosis_code", "D1", "alcohol"),
            ("flag", "diagnosis_code", "T1", "trauma"),
            ("group", "procedure_code", "L1", "G1"),
            ("title", "group", "G1", "  Other LABORATORY work "),
            *(
                ("severity", "condition_code", code, "critical")
                for code in ("C01", "C02", "C02")
            ),
            ("severity", "condition_code", "C03", "chronic"),
            *(("system", "condition_code", code, "heart") for code in ("C01", "C03")),
        ),
        pharmacy_fills=rows(
            "fill_id product_code tier status fill_date",
            *[(1, "00000000010001", 1, "P", period_start)] * 2,
            (2, "00000000010002", 1, "P", period_end),
            (3, "77", 0, "P", period_end),
            (4, "00000000020001", 2, "R", period_end),
            (5, "00000000030001", 2, "P", assessment_date),
            member_id="A",
            plan_paid=Decimal(10),
        ),
        member_conditions=rows(
            "member_id condition_code record_type",
            *[("A", "C01", "0")] * 2,
            *[
                ("A", "C02", "1"),
                ("A", "C03", "0"),
                ("A", "c02", "0"),
                ("B", "C01", "0"),
                ("B", "C02", "0"),
            ],
        ),
        contacts=rows(
            "case_id feed channel parent_type",
            *[(1, "call", "outbound", None)] * 2,
            *[
                (2, "case", "chat", None),
                (3, "case", "chat", "case"),
                (4, "case", "letter", None),
            ],
            (5, "grievance", None, None),
            member_id="A",
            contact_ts=datetime(2020, 6, 30, 23, 59),
        ),
        member_measures=rows(
            "person_id measure_name numerator denominator",
            *[
                (1, "eye_exam", 0, 1),
                (1, "eye_exam", 1, 0),
                (1, "bmi_check", 0, 1),
                (1, "bone_screen", None, 1),
            ],
            *[(1, "colon_screen", 0, 0), (2, "eye_exam", 0, 1)],
            measure_year=2020,
        ),
        enrollment=rows(
            "span_id person_id member_id contract tenure_months",
            (1, 1, "*A ", "H1", 14),
        ),
        care_roster=rows(
            "row_no person_id member_ref call_1 call_2 call_3 letter_1 enrolled_on completed",
            (
                1,
                1,
                "A_1",
                "2020-03-01",
                "2020-03-09",
                "2020-03-20",
                "1970-01-01",
                "2018-12-31",
                0,
            ),
            (2, 2, "B_1", "2020-03-05", "", None, "2020-04-01", "2020-01-01", 1),
            (3, 1, "B_2", "2020-05-05", None, None, None, None, 1),
        ),
        member_years=rows(
            "record_id person_id prior_score",
            (1, 1, 0.9),
            (2, 1, 0.7),
            (3, 2, 0.8),
            (4, 3, 0.1),
            plan_year=2020,
        ),
    )


def test_claim_line_counts_once_per_category_and_pair_requires_both_codes(
    spark, folder
):
    expected = [
        ("emergency", 2, 1, 120.0, 7.0),
        ("specialist", 1, 1, 100.0, 7.0),
        ("preventive", 1, 1, 3.0, 7.0),
    ]
    assert_rows_equal(
        claims.utilization_by_category(spark, folder), [("A", *row) for row in expected]
    )


def test_claim_line_with_null_network_counts_only_in_total(spark, folder):
    assert_rows_equal(
        claims.medical_cost_by_network(spark, folder)
        .where("member_id = 'A'")
        .drop("member_id"),
        [
            ("in", 1, 1, 100.0, 7.0, 4.0, 107.0),
            ("out", 1, 1, 20.0, 0.0, 4.0, 20.0),
            ("all", 2, 2, 123.0, 14.0, 12.0, 137.0),
        ],
    )


def test_drug_forms_count_as_one_product_and_tier_zero_counts_only_in_total(
    spark, folder
):
    assert_rows_equal(
        claims.pharmacy_tier_features(spark, folder),
        [("A", 3, 2, 30.0, 0.0, 2, 20.0, *(0, 0.0) * 5)],
    )


def test_same_day_laboratory_lines_count_as_one_visit(spark, folder):
    assert_rows_equal(claims.procedure_group_visits(spark, folder), [("A", 1, 0)])


def test_code_can_set_multiple_flags_and_out_of_period_claims_are_ignored(
    spark, folder
):
    assert_rows_equal(
        claims.code_set_flags(spark, folder),
        [("A", 0, 1, 1, 0, 0), ("B", 0, 0, 0, 0, 0)],
    )


def test_two_current_critical_conditions_set_high_need_flag(spark, folder):
    expected = [("A", 1, 2, 0, 1, 0, 1, 0, 0), ("B", 2, 2, 1, 1, 0, 1, 0, 0)]
    assert_rows_equal(conditions.condition_burden(spark, folder), expected)


def test_met_result_takes_precedence_and_null_result_is_not_a_gap(spark, folder):
    flags = ("gap_eye_exam", "gap_bmi_check", "gap_bone_screen", "gap_colon_screen")
    actual = quality.measure_compliance(spark, folder).select(
        "person_id", "eligible", "gaps", "percent_met", *flags
    )
    assert_rows_equal(
        actual, [(1, 3, 1, 33.33, 0, 1, -1, -1), (2, 1, 1, 0.0, 1, -1, -1, -1)]
    )


def test_person_without_contract_counts_only_in_total(spark, folder):
    actual = quality.measure_gap_rates(spark, folder).where("measure_name = 'eye_exam'")
    assert_rows_equal(
        actual,
        [(2020, "eye_exam", "H1", 1, 0, 0.0), (2020, "eye_exam", "(all)", 2, 1, 0.5)],
    )


def test_assessment_mart_uses_first_roster_row_per_enrolled_person(spark, folder):
    assert_rows_equal(
        care.assessment_feature_mart(spark, folder),
        [(1, "A", 14, 1, 11.0, 1, 1, 0, 1, 0, 3, 0, 0, 1)],
    )


def test_member_with_multiple_calls_counts_once_in_completion_rate(spark, folder):
    assert_rows_equal(
        care.reminder_calendar(spark, folder),
        [("call", 2020, 3, 4, 2, 0.5), ("letter", 2020, 4, 1, 1, 1.0)],
    )


def test_call_batches_are_deduplicated_by_person(spark, folder):
    batches = [
        lapse_scores.retention_call_batch(spark, folder, size=2, batch=batch).collect()
        for batch in (1, 2)
    ]
    assert [[row.record_id for row in batch] for batch in batches] == [[1, 3], [4]]
