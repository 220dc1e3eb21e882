"""DuckDB reference queries for the quality measure jobs."""

from cohortkit.plans.claims_sql import UTILIZATION_BY_CATEGORY
from cohortkit.plans.membership_sql import ACTIVE_MEMBERS, LATEST_SPAN_PER_PERSON
from cohortkit.plans.quality import TRACKED_MEASURES

_DEDUPLICATED_RESULTS = """(
    SELECT person_id, measure_year, measure_name, max(numerator) AS num, max(denominator) AS den
    FROM member_measures WHERE measure_name IS NOT NULL GROUP BY ALL
)"""
_RATED_FILTER = "summary_type = 'Measure' AND rated = 1 AND domain IN ('Clinical', 'Operations', 'Safety')"

_GAP_FLAGS = ", ".join(
    f"coalesce(max(CASE WHEN num = 0 THEN 1 WHEN num > 0 THEN 0 END) FILTER (den > 0 AND measure_name = '{name}'), -1)"
    f" AS gap_{name}"
    for name in TRACKED_MEASURES
)
MEASURE_COMPLIANCE = f"""
SELECT person_id, count(*) FILTER (den > 0) AS eligible, count(*) FILTER (den > 0 AND num = 0) AS gaps,
       coalesce(round(100 * count(*) FILTER (den > 0 AND num > 0) / nullif(eligible, 0), 2), 0) AS percent_met,
       {_GAP_FLAGS}
FROM {_DEDUPLICATED_RESULTS} WHERE measure_year = 2020 AND measure_name IN {TRACKED_MEASURES}
GROUP BY person_id
"""

MEASURE_GAP_RATES = f"""
SELECT measure_year, measure_name, contract, count(*) AS eligible, count(*) FILTER (num = 0) AS gaps,
       gaps / eligible AS gap_rate
FROM (
    SELECT results.*, contract FROM {_DEDUPLICATED_RESULTS} results JOIN {LATEST_SPAN_PER_PERSON} USING (person_id)
    UNION ALL SELECT *, '(all)' FROM {_DEDUPLICATED_RESULTS}
)
WHERE den > 0 AND contract IS NOT NULL
GROUP BY measure_year, measure_name, contract
"""

_YEAR_PIVOT_COLUMNS = ", ".join(
    f"max(num) FILTER (measure_year = {year}) AS numerator_{year},"
    f" max(den) FILTER (measure_year = {year}) AS denominator_{year}"
    for year in (2018, 2019, 2020)
)
MEASURE_RESULTS_BY_YEAR = f"""
SELECT person_id, measure_name, {_YEAR_PIVOT_COLUMNS}
FROM {_DEDUPLICATED_RESULTS} WHERE measure_year BETWEEN 2018 AND 2020 GROUP BY person_id, measure_name
"""

CALL_PRIORITY_RANK = f"""
WITH persons AS (
    SELECT person_id, coalesce(eligible, 0) AS eligible, coalesce(gaps, 0) AS gaps, coalesce(visits, 0) AS visits
    FROM ({ACTIVE_MEMBERS})
    LEFT JOIN ({MEASURE_COMPLIANCE}) USING (person_id)
    LEFT JOIN (SELECT * FROM ({UTILIZATION_BY_CATEGORY}) WHERE category = 'primary_care') USING (member_id)
), blended AS (
    SELECT *, rank() OVER by_eligible + count(*) OVER by_eligible
              + 2 * (rank() OVER by_gaps + count(*) OVER by_gaps)
              + 2 * (rank() OVER by_visits + count(*) OVER by_visits) AS tenths
    FROM persons
    WINDOW by_eligible AS (ORDER BY eligible), by_gaps AS (ORDER BY gaps), by_visits AS (ORDER BY visits DESC)
)
SELECT person_id, eligible, gaps, visits AS primary_care_visits, tenths / 10 / count(*) OVER () AS priority_index,
       row_number() OVER (ORDER BY tenths DESC, person_id) AS call_rank
FROM blended
"""

MEASURE_SCORECARD = f"""
SELECT dashboard_year, load_month, special_needs, domain, measure_name, weight, cut_2, cut_3, cut_4, cut_5,
       sum(num)::BIGINT AS num, sum(den)::BIGINT AS den, sum(prior_num)::BIGINT AS prior_num,
       sum(prior_den)::BIGINT AS prior_den, sum(enrolled)::BIGINT AS enrolled
FROM measure_summary
WHERE {_RATED_FILTER} AND dashboard_year IN (2021, 2022) AND load_month IN (201908, 202008)
GROUP BY ALL
"""

CONTRACT_STAR_RATINGS = f"""
SELECT 'current' AS edition, contract, special_needs, measure_name, star, weight
FROM measure_summary WHERE {_RATED_FILTER} AND dashboard_year = 2022
UNION
SELECT 'previous', contract, special_needs, measure_name, star, weight
FROM measure_summary WHERE {_RATED_FILTER} AND dashboard_year = 2021 AND load_month = 201908
"""
