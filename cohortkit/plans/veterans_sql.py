"""DuckDB SQL reference query for the deterministic part of the veteran cohort. Random pool sampling is excluded."""

PERSON_SOURCES = """
WITH leaders AS (
    SELECT contract FROM enrollment WHERE veteran_listed = 1 AND contract IS NOT NULL
    GROUP BY contract ORDER BY count(DISTINCT person_id) DESC, contract LIMIT 5
)
SELECT person_id,
       CASE WHEN bool_or(veteran_listed = 1) THEN 'listed'
            WHEN bool_or(survey_answer NOT IN ('Veteran', 'Serving')) THEN 'survey'
            WHEN bool_or(product = 'MA' AND eff_date <= '2020-06-01' AND term_date >= '2020-06-30'
                         AND tenure_months > 6 AND contract IN (FROM leaders)) THEN 'general' END AS source
FROM enrollment GROUP BY person_id HAVING source IS NOT NULL
"""
