"""DuckDB SQL equivalent of the benefit change panel job."""

BENEFIT_CHANGE_PANEL = """
SELECT record_id, person_id || '_' || plan_id || '_' || period AS panel_id, period,
       premium, premium_change, deductible_change, copay_change,
       coalesce(medical_changes >= 1, false) AS medical_changed, coalesce(drug_changes >= 1, false) AS drug_changed,
       list_count([outcome_1, outcome_2, outcome_3, outcome_4, outcome_5])::INT AS outcomes_known
FROM member_years
JOIN (VALUES (2018, '2018-2019'), (2019, '2019-2020')) periods (plan_year, period) USING (plan_year)
JOIN (SELECT DISTINCT * FROM plan_changes) USING (plan_year, plan_id)
WHERE low_income IS NULL AND coalesce(special_needs, 'N') = 'N' AND outcomes_known > 0
  AND (medical_changed OR drug_changed)
"""
