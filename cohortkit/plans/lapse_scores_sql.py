"""DuckDB SQL equivalents of the lapse score jobs."""

from cohortkit.plans.membership_sql import CLEAN_ID, LATEST_SPAN_PER_MEMBER

_SCORED_AND_LABELLED = (
    "(SELECT * FROM member_years WHERE prior_score IS NOT NULL AND lapsed IN (0, 1))"
)
_CUMULATIVE_GAINS = """
    ones / nullif(population, 0) AS target_rate,
    sum(ones) OVER (ORDER BY decile) / nullif(sum(population) OVER (ORDER BY decile), 0) AS cumulative_rate,
    sum(ones) OVER (ORDER BY decile) / nullif(sum(ones) OVER (), 0) AS captured
"""


def _build_deciles_sql(condition: str) -> str:
    return f"""(
        SELECT *, if(n = 1, 1, 11 - greatest(1, ceil(10 * (r - 1) / (n - 1))))::INT AS decile
        FROM (
            SELECT * REPLACE ({CLEAN_ID} AS member_id),
                   row_number() OVER (ORDER BY prior_score, record_id) AS r, count(*) OVER () AS n
            FROM member_years WHERE prior_score IS NOT NULL AND {condition}
        )
    )"""


GAINS_TABLE = f"""
SELECT *, {_CUMULATIVE_GAINS},
       round_even(population * sum(ones) OVER () / sum(population) OVER (), 0)::BIGINT AS expected
FROM (
    SELECT decile, count(*) AS population, count(*) FILTER (lapsed = 1) AS ones
    FROM {_build_deciles_sql("lapsed IN (0, 1)")} GROUP BY decile
)
"""

SCORE_BACKTEST = f"""
SELECT *, {_CUMULATIVE_GAINS}
FROM (
    SELECT decile, count(*) AS scored, count(outcome) AS population, count(*) FILTER (outcome = 1) AS ones
    FROM {_build_deciles_sql("plan_year = 2019")}
    LEFT JOIN (SELECT {CLEAN_ID} AS member_id, max(lapsed_later) AS outcome FROM enrollment GROUP BY 1)
        USING (member_id)
    GROUP BY decile
)
"""

DECILE_THRESHOLD_SUMMARY = f"""
SELECT decile, cutoff, count(*) AS records, min(prior_score) AS min_score, max(prior_score) AS max_score,
       avg(prior_score) AS mean_score, count(*) FILTER (prior_score >= cutoff) AS flagged,
       flagged / records AS flagged_share
FROM (
    SELECT *, unnest([0.19, 0.5, 0.77, 0.81])::DOUBLE AS cutoff
    FROM (SELECT unnest([decile, 0]) AS decile, prior_score FROM {_build_deciles_sql("plan_year = 2020")})
)
GROUP BY decile, cutoff
"""

ROC_CURVE = f"""
SELECT DISTINCT prior_score AS threshold,
       (sum(lapsed) OVER downward)::BIGINT AS true_positives,
       (sum(1 - lapsed) OVER downward)::BIGINT AS false_positives,
       true_positives / nullif(sum(lapsed) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - lapsed) OVER (), 0) AS fpr
FROM {_SCORED_AND_LABELLED} WINDOW downward AS (ORDER BY prior_score DESC)
"""

ROC_AUC_BY_MARKET = f"""
SELECT plan_year, market, count(*) FILTER (lapsed = 1) AS positives, count(*) FILTER (lapsed = 0) AS negatives,
       (sum(lapsed * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
    FROM (SELECT plan_year, unnest([market, '(all)']) AS market, prior_score, lapsed FROM {_SCORED_AND_LABELLED})
    WHERE market IS NOT NULL
    WINDOW upward AS (PARTITION BY plan_year, market ORDER BY prior_score)
)
GROUP BY plan_year, market
"""

MEAN_ROC_BAND = f"""
WITH corners AS (
    SELECT DISTINCT market, sum(lapsed) OVER downward AS tp, sum(1 - lapsed) OVER downward AS fp
    FROM {_SCORED_AND_LABELLED} WINDOW downward AS (PARTITION BY market ORDER BY prior_score DESC)
    UNION SELECT market, 0, 0 FROM {_SCORED_AND_LABELLED}
), grid AS (
    SELECT market, max(tp) AS p, max(fp) AS n, unnest(range(100)) AS point
    FROM corners GROUP BY market HAVING max(tp) > 0 AND max(fp) > 0
), around AS (
    SELECT point, p, n,
           max(fp) FILTER (99 * fp <= point * n) AS x0, max(tp) FILTER (99 * fp <= point * n) AS y0,
           min(fp) FILTER (99 * fp > point * n) AS x1, min(tp) FILTER (99 * fp > point * n) AS y1
    FROM grid JOIN corners USING (market) GROUP BY market, point, p, n
), heights AS (
    SELECT point,
           CASE point WHEN 0 THEN 0 WHEN 99 THEN 1 ELSE (y0 + (y1 - y0) * (point * n / 99 - x0) / (x1 - x0)) / p END
               AS height
    FROM around
)
SELECT point::INT AS point, point / 99 AS fpr, avg(height) AS mean_tpr, stddev_pop(height) AS std_tpr,
       greatest(mean_tpr - std_tpr, 0) AS lower_tpr, least(mean_tpr + std_tpr, 1) AS upper_tpr,
       sum(avg(height) * if(point IN (0, 99), 0.5, 1)) OVER () / 99 AS mean_auc
FROM heights GROUP BY heights.point
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT label, count(*) FILTER (lapsed = label) AS support,
           count(*) FILTER (lapsed = label AND guess = 0) AS predicted_0,
           count(*) FILTER (lapsed = label AND guess = 1) AS predicted_1,
           coalesce(avg(if(lapsed = label, 1, 0)) FILTER (guess = label), 0) AS "precision",
           coalesce(avg(if(guess = label, 1, 0)) FILTER (lapsed = label), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg(if(guess = lapsed, 1, 0)) AS accuracy
    FROM (SELECT lapsed, if(prior_score >= 0.5, 1, 0) AS guess, unnest([0, 1]) AS label FROM {_SCORED_AND_LABELLED})
    GROUP BY label
)
SELECT * REPLACE (label::VARCHAR AS label) FROM classes
UNION ALL
SELECT kind, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
       sum(weight * "precision") / sum(weight), sum(weight * recall) / sum(weight), sum(weight * f1) / sum(weight),
       max(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([1, support]) AS weight FROM classes)
GROUP BY kind
"""

SCORE_DENSITY = """
SELECT plan_year, point::INT AS point, point / 100 AS x, bandwidth,
       avg(exp(-pow((point / 100 - prior_score) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM (
    SELECT plan_year, stddev_samp(prior_score) * pow(count(prior_score), -0.2) AS bandwidth,
           unnest(range(101)) AS point
    FROM member_years GROUP BY plan_year HAVING count(DISTINCT prior_score) > 1
) grid
JOIN member_years USING (plan_year)
GROUP BY plan_year, grid.point, bandwidth
"""

RETENTION_CALL_BATCH = """
SELECT record_id, person_id, market, prior_score FROM member_years
WHERE plan_year = 2020 AND prior_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY prior_score DESC, record_id) = 1
ORDER BY prior_score DESC, record_id LIMIT 600
"""

LAPSE_SCORE_DELIVERY = f"""
SELECT record_id, member_id, full_name, upper(trim(span.market, ' ')) AS market, county, contract, span.tenure_months,
       coalesce(upper(trim(span.sales_channel, ' ')) IN ('AGENCY', 'EXCHANGE', 'PARTNER'), false) AS broker,
       prior_score, decile, CASE WHEN decile <= 3 THEN 'High' WHEN decile <= 7 THEN 'Medium' ELSE 'Low' END AS band
FROM {_build_deciles_sql("plan_year = 2019")} JOIN {LATEST_SPAN_PER_MEMBER} span USING (member_id)
WHERE special_needs = 'N'
"""

COUNTY_RISK_SUMMARY = f"""
SELECT market, county, count(DISTINCT member_id) FILTER (band = 'High') AS high_members,
       count(DISTINCT member_id) FILTER (band = 'Medium') AS medium_members,
       count(DISTINCT member_id) FILTER (band = 'Low') AS low_members,
       count(DISTINCT member_id) AS members, avg(tenure_months) AS mean_tenure
FROM ({LAPSE_SCORE_DELIVERY}) WHERE market IS NOT NULL AND county IS NOT NULL
GROUP BY market, county
"""
