"""DuckDB reference query for the outreach job that does not use clustering."""

from cohortkit.plans.quality import TRACKED_MEASURES

PILOT_MEASURE_HISTORY = f"""
SELECT person_id, measure_name, max(met) FILTER (measure_year = 2019) AS met_last_year,
       max(met) FILTER (measure_year = 2020) AS met_this_year, max(prior_score) AS prior_score
FROM (
    SELECT person_id, measure_year, measure_name, max(numerator) AS met FROM member_measures
    WHERE measure_year IN (2019, 2020) AND measure_name IN {TRACKED_MEASURES}
    GROUP BY ALL HAVING max(denominator) > 0
)
JOIN (FROM member_years WHERE plan_year = 2020 AND age >= 65 AND prior_score >= 0.19) USING (person_id)
GROUP BY person_id, measure_name
"""
