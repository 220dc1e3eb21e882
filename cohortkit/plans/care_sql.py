"""DuckDB reference queries for the care management jobs."""

from cohortkit.plans.claims_sql import PROCEDURE_GROUP_VISITS
from cohortkit.plans.membership_sql import LATEST_SPAN_PER_MEMBER

_ROSTER = "(SELECT * FROM care_roster QUALIFY row_no = min(row_no) OVER (PARTITION BY person_id))"
_DATE_PRESENT = "NOT IN ('', '1970-01-01')"
_ORDER_BY_URGENCY = (
    "ORDER BY high_priority DESC NULLS FIRST, urgency DESC NULLS FIRST, row_no DESC"
)

CARE_GAP_WORK_LISTS = f"""
SELECT person_id, contract, coalesce(manager, 'UnAssigned') AS manager, coalesce(owner, 'UnAssigned') AS owner,
       row_number() OVER (PARTITION BY contract {_ORDER_BY_URGENCY}) AS contract_rank,
       if(contract_rank <= 40, 'Y', 'N') AS top_40,
       row_number() OVER (PARTITION BY contract, coalesce(owner, 'UnAssigned') {_ORDER_BY_URGENCY}) AS owner_rank,
       replace(strftime(last_contact, '%Y-%m-%d'), '1970-01-01', '') AS last_contact
FROM {_ROSTER} WHERE contract IS NOT NULL
"""

REMINDER_CALENDAR = f"""
SELECT kind, year, month, sum(times)::BIGINT AS reminders, count(*) AS members, avg(completed) AS completion_rate
FROM (
    SELECT kind, try_cast(split_part(day, '-', 1) AS INT) AS year, try_cast(split_part(day, '-', 2) AS INT) AS month,
           person_id, completed, count(*) AS times
    FROM (
        SELECT 'letter' AS kind, unnest([letter_1, letter_2]) AS day, person_id, completed FROM {_ROSTER}
        UNION ALL SELECT 'call', unnest([call_1, call_2, call_3]), person_id, completed FROM {_ROSTER}
    )
    WHERE day {_DATE_PRESENT}
    GROUP BY ALL
)
GROUP BY ALL
"""

ASSESSMENT_FEATURE_MART = f"""
SELECT person_id, member_id, tenure_months, coalesce(visits, 0) AS visits, coalesce(paid, 0)::DOUBLE AS plan_paid,
       coalesce(denied_claims, 0) AS denied_claims, coalesce(lab_visits, 0) AS lab_visits,
       coalesce(dental_visits, 0) AS dental_visits, coalesce(fills, 0) AS fills,
       if(letter_1 {_DATE_PRESENT}, 1, 0) + if(letter_2 {_DATE_PRESENT}, 1, 0) AS letters,
       if(call_1 {_DATE_PRESENT}, 1, 0) + if(call_2 {_DATE_PRESENT}, 1, 0) + if(call_3 {_DATE_PRESENT}, 1, 0) AS calls,
       if(initial_done {_DATE_PRESENT}, 1, 0) AS had_initial,
       CASE WHEN latest_done {_DATE_PRESENT} THEN 1 WHEN enrolled_on {_DATE_PRESENT} AND enrolled_on < '2019' THEN 0 ELSE -1 END
           AS had_latest,
       1 - completed AS missed
FROM (SELECT *, left(member_ref, -2) AS member_id FROM {_ROSTER})
JOIN (SELECT member_id, tenure_months FROM {LATEST_SPAN_PER_MEMBER}) USING (member_id)
LEFT JOIN (
    SELECT member_id, count(DISTINCT service_date) FILTER (status = 'P') AS visits,
           sum(paid) FILTER (status = 'P') AS paid, count(DISTINCT claim_id) FILTER (status = 'D') AS denied_claims
    FROM (SELECT DISTINCT * FROM claim_lines WHERE year(service_date) = 2018) GROUP BY member_id
) USING (member_id)
LEFT JOIN ({PROCEDURE_GROUP_VISITS}) USING (member_id)
LEFT JOIN (
    SELECT member_id, count(DISTINCT fill_id) AS fills
    FROM pharmacy_fills WHERE status = 'P' AND year(fill_date) = 2018 GROUP BY member_id
) USING (member_id)
WHERE tenure_months IS NOT NULL
"""
