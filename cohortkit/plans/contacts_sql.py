"""DuckDB reference queries for the contact jobs."""

from cohortkit.plans.claims_sql import FIRST_HALF_OF_2020
from cohortkit.plans.contacts import GRIEVANCE_CATEGORIES

_CONTACTS = f"(SELECT DISTINCT * FROM contacts WHERE member_id IS NOT NULL AND contact_ts::DATE {FIRST_HALF_OF_2020})"

CONTACT_FEATURES = f"""
SELECT member_id, coalesce(calls, 0) AS calls, coalesce(grievances, 0) AS grievances,
       coalesce(denied_lines, 0) AS denied_lines
FROM (
    SELECT member_id, count(*) FILTER (feed = 'grievance') AS grievances,
           count(*) FILTER (
               feed = 'call'
               OR feed = 'case' AND channel IN ('phone', 'chat', 'callback', 'message') AND parent_type IS NULL
           ) AS calls
    FROM {_CONTACTS} GROUP BY member_id
)
FULL JOIN (
    SELECT member_id, count(DISTINCT line_id) AS denied_lines
    FROM claim_lines WHERE status = 'D' AND decision_date {FIRST_HALF_OF_2020} GROUP BY member_id
) USING (member_id)
WHERE calls > 0 OR grievances > 0 OR denied_lines > 0
"""

GRIEVANCE_CATEGORY_COUNTS = f"""
SELECT member_id,
       {", ".join(f"count(*) FILTER (category = '{name}') AS grv_{name}" for name in GRIEVANCE_CATEGORIES)},
       count(*) FILTER (category IN {GRIEVANCE_CATEGORIES}) AS total
FROM {_CONTACTS} WHERE feed = 'grievance' GROUP BY member_id
"""

NOTE_TERM_COUNTS = r"""
SELECT case_id, term, count(*) AS occurrences
FROM (
    SELECT case_id, unnest(regexp_split_to_array(lower(note), '[^\p{L}\p{N}_]+')) AS term
    FROM (SELECT DISTINCT case_id, note FROM contacts)
)
WHERE length(term) >= 2 AND term NOT IN ('to', 'on', 'will')
GROUP BY case_id, term
"""

NOTE_COSINE_MATCHES = f"""
WITH terms AS (
    SELECT *, sqrt(sum(occurrences * occurrences) OVER (PARTITION BY case_id)) AS norm
    FROM ({NOTE_TERM_COUNTS}) JOIN (SELECT DISTINCT case_id, feed FROM contacts) USING (case_id)
), pairs AS (
    SELECT g.case_id AS grievance_id, c.case_id,
           round(sum(g.occurrences * c.occurrences) / (g.norm * c.norm), 9) AS cosine
    FROM terms g JOIN terms c USING (term)
    WHERE g.feed = 'grievance' AND c.feed = 'case'
    GROUP BY g.case_id, c.case_id, g.norm, c.norm
)
SELECT grievance_id, (row_number() OVER (PARTITION BY grievance_id ORDER BY cosine DESC, case_id))::INT AS match_rank,
       case_id, cosine
FROM pairs QUALIFY match_rank <= 3
"""
