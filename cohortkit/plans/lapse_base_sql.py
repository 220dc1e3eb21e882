"""DuckDB reference query for the lapse training table."""

from cohortkit.plans.contacts import GRIEVANCE_CATEGORIES
from cohortkit.plans.lapse_base import (
    MODE_IMPUTED_COLUMNS,
    ZERO_IMPUTED_COLUMNS,
    LAPSE_MEASURES,
)
from cohortkit.plans.membership_sql import CLEAN_ID, LATEST_SPAN_PER_MEMBER
from cohortkit.plans.quality import TRACKED_MEASURES

_MODES = ", ".join(
    f"coalesce({name}, (SELECT {name} FROM kept WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))"
    f" AS {name}"
    for name in MODE_IMPUTED_COLUMNS
)
_GAPS = ", ".join(
    "coalesce((SELECT CASE WHEN num = 0 THEN 1 WHEN num > 0 THEN 0 END FROM results"
    f" WHERE results.person_id = kept.person_id AND measure_name = '{name}'), -1) AS gap_{name}"
    for name in LAPSE_MEASURES
)

LAPSE_MODELLING_BASE = f"""
WITH results AS MATERIALIZED (
    SELECT person_id, measure_name, max(numerator) AS num FROM member_measures
    WHERE measure_year = 2019 GROUP BY ALL HAVING max(denominator) > 0
), kept AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (tenure_months) REPLACE ({CLEAN_ID} AS member_id)
        FROM member_years WHERE plan_year = 2019 AND special_needs = 'N'
    )
    JOIN (
        SELECT member_id, least(tenure_months, 120) AS tenure_months
        FROM {LATEST_SPAN_PER_MEMBER} WHERE tenure_months IS NOT NULL
    ) USING (member_id)
    JOIN (
        SELECT {CLEAN_ID} AS member_id, max(lapsed_later) AS outcome
        FROM enrollment WHERE lapsed_later IN (0, 1) GROUP BY 1
    ) USING (member_id)
    LEFT JOIN (SELECT DISTINCT * FROM plan_changes) USING (plan_id, plan_year)
    LEFT JOIN (
        SELECT member_id, count(DISTINCT case_id) AS grievances FROM contacts
        WHERE feed = 'grievance' AND year(contact_ts) = 2019 AND category IN {GRIEVANCE_CATEGORIES} GROUP BY 1
    ) USING (member_id)
    LEFT JOIN (
        SELECT person_id, count(*) FILTER (num > 0) / count(*) AS compliance_ratio
        FROM results WHERE measure_name IN {TRACKED_MEASURES} GROUP BY 1
    ) USING (person_id)
)
SELECT record_id, person_id, member_id, {_MODES},
       {", ".join(f"coalesce({name}, 0) AS {name}" for name in ZERO_IMPUTED_COLUMNS)}, {_GAPS}, outcome
FROM kept
"""
