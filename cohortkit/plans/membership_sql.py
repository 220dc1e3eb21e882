"""DuckDB SQL equivalents of the membership jobs."""

CLEAN_ID = r"nullif(regexp_replace(replace(member_id, '*', ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '')"
ORDER_BY_LATEST = "ORDER BY eff_date DESC NULLS LAST, span_id DESC"
ACTIVE_SPANS = """(
    SELECT * FROM enrollment
    WHERE status = 'Active' AND product = 'MA' AND eff_date <= DATE '2020-06-01' AND term_date >= DATE '2020-06-30'
)"""
LATEST_SPAN_PER_PERSON = f"""(
    SELECT * FROM enrollment QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_LATEST}) = 1
)"""
LATEST_SPAN_PER_MEMBER = f"""(
    SELECT * FROM (SELECT * REPLACE ({CLEAN_ID} AS member_id) FROM enrollment)
    WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id {ORDER_BY_LATEST}) = 1
)"""

ACTIVE_MEMBERS = f"""
SELECT person_id, span_id, {CLEAN_ID} AS member_id, contract, eff_date, term_date, age, tenure_months,
       CASE WHEN facility_miles = 0 THEN 1 ELSE facility_miles END AS facility_miles,
       CASE WHEN trim(pcp_name, ' ') NOT IN ('', 'NULL') THEN 1 ELSE 0 END AS has_pcp,
       CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS male
FROM {ACTIVE_SPANS}
QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_LATEST}) = 1
"""

MEMBERSHIP_MOVEMENT = """
SELECT person_id, CASE WHEN earlier AND later THEN 'stayed' WHEN later THEN 'joined' ELSE 'left' END AS movement
FROM (
    SELECT person_id,
           bool_or(eff_date <= DATE '2019-06-01' AND term_date >= DATE '2019-06-30') AS earlier,
           bool_or(eff_date <= DATE '2020-06-01' AND term_date >= DATE '2020-06-30') AS later
    FROM enrollment WHERE status = 'Active' AND product = 'MA' GROUP BY person_id
)
WHERE earlier OR later
"""

MEMBERSHIP_CROSSTAB = """
WITH spans AS (
    SELECT DISTINCT span_id, person_id, contract, upper(trim(sales_channel, ' ')) AS channel
    FROM enrollment WHERE contract IS NOT NULL AND sales_channel IS NOT NULL
), cells AS (
    SELECT coalesce(contract, '(all)') AS contract, coalesce(channel, '(all)') AS sales_channel,
           count(*) AS spans, count(DISTINCT person_id) AS persons
    FROM spans GROUP BY CUBE (spans.contract, channel)
)
SELECT contract, sales_channel, coalesce(spans, 0) AS spans, coalesce(persons, 0) AS persons,
       coalesce(spans, 0) / nullif(max(spans) OVER (PARTITION BY contract), 0) AS share
FROM (SELECT DISTINCT contract, unnest((SELECT list(DISTINCT sales_channel) FROM cells)) AS sales_channel FROM cells)
LEFT JOIN cells USING (contract, sales_channel)
"""

MARKET_PLAN_MIX = f"""
SELECT market, plan_type, count(*) AS persons, count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM (
    SELECT upper(trim(market, ' ')) AS market, plan_type FROM {ACTIVE_SPANS}
    QUALIFY row_number() OVER (PARTITION BY person_id {ORDER_BY_LATEST}) = 1
)
GROUP BY market, plan_type
"""

FEED_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed,
           (SELECT count(*) FROM {feed}) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows,
           (SELECT count(*) FROM {feed} WHERE {CLEAN_ID} IS NULL) AS missing_ids,
           count(fed.id) AS distinct_ids,
           coalesce(max(n) FILTER (fed.id IS NOT NULL), 0) AS largest_id_rows,
           count(fed.id) FILTER (known.id IS NOT NULL) AS matched_ids,
           count(fed.id) FILTER (known.id IS NULL) AS unmatched_ids,
           count(known.id) FILTER (fed.id IS NULL) AS absent_ids,
           matched_ids / nullif(distinct_ids, 0) AS match_rate
    FROM (SELECT {CLEAN_ID} AS id, count(*) AS n FROM {feed} GROUP BY id) fed
    FULL JOIN (SELECT DISTINCT {CLEAN_ID} AS id FROM enrollment) known ON fed.id = known.id
    """
    for feed in (
        "claim_lines",
        "pharmacy_fills",
        "member_conditions",
        "contacts",
        "member_years",
    )
)
