"""DuckDB reference queries for the condition jobs."""

from cohortkit.plans.conditions import CONDITION_CODES, REPORTED_SYSTEMS

CONDITION_FLAGS = f"""
SELECT member_id, {", ".join(f"max(if(condition_code = '{code}', 1, 0)) AS {code}" for code in CONDITION_CODES)}
FROM member_conditions WHERE record_type = '0' GROUP BY member_id
"""

_SYSTEMS = ", ".join(
    f"max(if(kind = 'system' AND label = '{name}', 1, 0)) AS {name}"
    for name in REPORTED_SYSTEMS
)
CONDITION_BURDEN = f"""
SELECT member_id,
       count(DISTINCT code) FILTER (kind = 'severity' AND label = 'critical') AS critical,
       count(DISTINCT code) FILTER (kind = 'severity' AND label IN ('critical', 'chronic')) AS total,
       if(critical > 1 OR total > 5, 1, 0) AS high_need,
       count(DISTINCT label) FILTER (kind = 'system') AS systems, {_SYSTEMS}
FROM member_conditions LEFT JOIN code_lists ON code = condition_code
WHERE record_type = '0'
GROUP BY member_id
"""
