"""DuckDB SQL reference queries for the segmentation jobs with fixed centroids."""

from cohortkit.plans.extract_sql import build_unpivot_sql
from cohortkit.plans.segments import USAGE_FEATURES

GROUP_CENTROID_DISTANCES = f"""
WITH centres AS (
    SELECT market, feature, count(*) AS records, avg(z) AS z
    FROM (
        SELECT *, coalesce((x - avg(x) OVER whole) / nullif(stddev_pop(x) OVER whole, 0), 0) AS z
        FROM (SELECT market, feature, coalesce(x, 0) AS x FROM {build_unpivot_sql()})
        WINDOW whole AS (PARTITION BY feature)
    )
    WHERE market IS NOT NULL GROUP BY market, feature
)
SELECT a.market AS market_a, b.market AS market_b, a.records AS records_a, b.records AS records_b,
       sqrt(sum((a.z - b.z) * (a.z - b.z))) AS distance
FROM centres a JOIN centres b USING (feature) GROUP BY ALL
"""

NEAREST_CENTROID_ASSIGNMENT = f"""
WITH cells AS (SELECT record_id, plan_year, feature, coalesce(x, 0) AS x FROM {build_unpivot_sql(USAGE_FEATURES)}),
centres AS (
    SELECT CASE WHEN risk_score <= 1 THEN 0 WHEN risk_score <= 2 THEN 1 ELSE 2 END AS segment, feature, avg(x) AS centre
    FROM cells JOIN member_years USING (record_id, plan_year)
    WHERE plan_year = 2018 AND risk_score IS NOT NULL GROUP BY ALL
)
SELECT record_id, segment, sqrt(sum((x - centre) * (x - centre))) AS distance
FROM cells JOIN centres USING (feature) WHERE plan_year > 2018 GROUP BY record_id, segment
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance, segment) = 1
"""
