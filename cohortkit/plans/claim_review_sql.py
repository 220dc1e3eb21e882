"""DuckDB reference queries for the claim feed review jobs."""

from cohortkit.plans.claims_sql import PAID_LINES
from cohortkit.plans.membership_sql import ACTIVE_SPANS, CLEAN_ID

COHORT_CLAIM_EXTRACT = f"""
SELECT line_id, claim_id, member_id, service_date, trim(procedure_code, ' ') AS procedure_code,
       trim(diagnosis_code, ' ') AS diagnosis_code, paid::DOUBLE AS paid
FROM {PAID_LINES}
WHERE member_id IN (SELECT {CLEAN_ID} FROM {ACTIVE_SPANS})
"""

UNENROLLED_CLAIMS = f"""
SELECT member_id, count(*) AS lines, coalesce(sum(paid), 0)::DOUBLE AS plan_paid,
       min(service_date) AS first_service, max(service_date) AS last_service
FROM (SELECT DISTINCT * FROM claim_lines WHERE status = 'P')
ANTI JOIN (SELECT {CLEAN_ID} AS member_id FROM enrollment) USING (member_id)
GROUP BY member_id
"""

SPEND_CONCENTRATION = f"""
SELECT member_id, spend::DOUBLE AS plan_paid,
       (rank() OVER (ORDER BY spend) + (count(*) OVER (PARTITION BY spend) - 1) / 2) / count(*) OVER () AS percentile,
       (sum(spend) OVER (ORDER BY spend DESC, member_id))::DOUBLE AS running_paid,
       running_paid / nullif(sum(spend) OVER (), 0) AS running_share
FROM (SELECT member_id, coalesce(sum(paid), 0) AS spend FROM {PAID_LINES} GROUP BY member_id)
"""

CLAIM_COST_QUANTILES = """
SELECT procedure_code, count(*) AS lines, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_paid,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_paid
FROM (
    SELECT DISTINCT line_id, trim(procedure_code, ' ') AS procedure_code, paid::DOUBLE AS x
    FROM claim_lines WHERE status = 'P' AND paid IS NOT NULL AND procedure_code IS NOT NULL
)
GROUP BY procedure_code
"""

CLAIM_NULL_PROFILE = """
SELECT column_name, all_rows - filled AS nulls, 100 * filled / nullif(all_rows, 0) AS percent_populated
FROM (
    UNPIVOT (SELECT count(*) AS all_rows, count(COLUMNS(*)) FROM claim_lines)
    ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled
)
"""
