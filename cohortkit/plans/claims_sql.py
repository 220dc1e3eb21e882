"""DuckDB reference queries for the claim and pharmacy feature jobs."""

from cohortkit.plans.claims import CODE_COLUMNS, DRUG_TIERS, SERVICE_CATEGORIES

FIRST_HALF_OF_2020 = "BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'"
PAID_LINES = f"(SELECT DISTINCT * FROM claim_lines WHERE status = 'P' AND service_date {FIRST_HALF_OF_2020})"

_CODES = " UNION ALL ".join(
    f"SELECT line_id, '{column}' AS field, trim({column}, ' ') AS code FROM {PAID_LINES}"
    for column in CODE_COLUMNS
)
_MATCHES = f"(SELECT DISTINCT line_id, kind, field, label FROM ({_CODES}) JOIN code_lists USING (field, code))"
_UTILIZATION_AGGREGATES = """
    count(DISTINCT claim_id) AS claims, count(DISTINCT service_date) AS visits,
    coalesce(sum(paid), 0)::DOUBLE AS plan_paid,
    coalesce(sum(copay::DECIMAL(20, 2) + coinsurance + deductible), 0)::DOUBLE AS member_paid
"""

UTILIZATION_BY_CATEGORY = f"""
SELECT member_id, category, {_UTILIZATION_AGGREGATES}
FROM {PAID_LINES}
JOIN (
    SELECT line_id, label AS category FROM {_MATCHES} GROUP BY line_id, label
    HAVING bool_or(kind = 'service')
        OR count(*) FILTER (kind = 'pair' AND field IN ('procedure_code', 'diagnosis_code')) = 2
) USING (line_id)
GROUP BY member_id, category
"""

MEDICAL_COST_BY_NETWORK = f"""
SELECT member_id, network, {_UTILIZATION_AGGREGATES}, coalesce(sum(deductible), 0)::DOUBLE AS deductible_paid,
       round(plan_paid + member_paid, 2) AS total_cost
FROM (
    SELECT *, 'all' AS network FROM {PAID_LINES}
    UNION ALL SELECT *, 'in' FROM {PAID_LINES} WHERE in_network = 'Y'
    UNION ALL SELECT *, 'out' FROM {PAID_LINES} WHERE in_network = 'N'
)
GROUP BY member_id, network
"""

PROCEDURE_GROUP_VISITS = """
SELECT member_id,
       count(DISTINCT service_date) FILTER (titles.label ILIKE '%laboratory%') AS lab_visits,
       count(DISTINCT service_date) FILTER (titles.label ILIKE '%dental%') AS dental_visits
FROM claim_lines
JOIN code_lists grouped ON grouped.kind = 'group' AND grouped.code = trim(procedure_code, ' ')
JOIN code_lists titles ON titles.kind = 'title' AND titles.code = grouped.label
WHERE status = 'P' AND year(service_date) = 2018
GROUP BY member_id
HAVING lab_visits + dental_visits > 0
"""

CODE_SET_FLAGS = f"""
SELECT member_id,
       max(if(label = 'trauma', 1, 0)) AS trauma,
       max(if(label IN ('depression', 'anxiety', 'conduct', 'dissociation'), 1, 0)) AS mental_health,
       max(if(label IN ('alcohol', 'tobacco', 'substance'), 1, 0)) AS addiction,
       max(if(label = 'phone_visit', 1, 0)) AS phone_visit,
       max(if(label = 'care_management', 1, 0)) AS care_management
FROM {PAID_LINES} LEFT JOIN (SELECT * FROM {_MATCHES} WHERE kind = 'flag') USING (line_id)
GROUP BY member_id
"""

_VISITS = ", ".join(
    f"coalesce(max(visits) FILTER (category = '{name}'), 0) AS {name}_visits"
    for name in SERVICE_CATEGORIES
)
CLAIM_FEATURES = f"""
SELECT member_id, {_VISITS}, medical_cost, trauma, mental_health, addiction, phone_visit, care_management
FROM ({CODE_SET_FLAGS})
JOIN (SELECT member_id, total_cost AS medical_cost FROM ({MEDICAL_COST_BY_NETWORK}) WHERE network = 'all')
    USING (member_id)
LEFT JOIN ({UTILIZATION_BY_CATEGORY}) USING (member_id)
GROUP BY ALL
"""

_TIERS = ", ".join(
    f"count(*) FILTER (tier = {tier}) AS tier{tier}_fills,"
    f" coalesce(sum(fills.plan_paid) FILTER (tier = {tier}), 0)::DOUBLE AS tier{tier}_paid"
    for tier in DRUG_TIERS
)
PHARMACY_TIER_FEATURES = f"""
SELECT member_id, count(*) AS fills, count(DISTINCT left(product_code, 10)) AS distinct_products,
       coalesce(sum(plan_paid), 0)::DOUBLE AS plan_paid, coalesce(sum(member_paid), 0)::DOUBLE AS member_paid, {_TIERS}
FROM (SELECT DISTINCT * FROM pharmacy_fills WHERE status = 'P' AND fill_date {FIRST_HALF_OF_2020}) fills
GROUP BY member_id
"""
