"""DuckDB reference queries for the closed-form classifiers. Nearest neighbours are found by brute-force search."""

from cohortkit.plans.extract import LAPSE_PREDICTORS, SIMILARITY_FEATURES
from cohortkit.plans.extract_sql import build_unpivot_sql

NAIVE_BAYES_LAPSE = f"""
WITH cells AS (SELECT * REPLACE (coalesce(x, 0) AS x) FROM {build_unpivot_sql(LAPSE_PREDICTORS)}),
train AS (SELECT * FROM cells WHERE plan_year = 2018 AND lapsed IN (0, 1)),
classes AS (
    SELECT lapsed AS class, feature, count(*) AS size, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM train GROUP BY feature)) AS spread
    FROM train GROUP BY lapsed, feature
), joint AS (
    SELECT record_id, lapsed, class, ln(max(size)) - sum(ln(spread) + (x - mean) * (x - mean) / spread) / 2 AS log_joint
    FROM cells JOIN classes USING (feature) WHERE plan_year = 2019 GROUP BY record_id, lapsed, class
), posterior AS (
    SELECT record_id, lapsed, sum(class * weight) / sum(weight) AS p
    FROM (SELECT *, exp(log_joint - max(log_joint) OVER (PARTITION BY record_id)) AS weight FROM joint)
    GROUP BY record_id, lapsed
)
SELECT record_id, lapsed, if(p < 1e-12, 0, p) AS probability, if(p > 0.5, 1, 0) AS predicted FROM posterior
"""

_SQUARED_DISTANCE = " + ".join(
    f"pow(coalesce(later.{x}, 0) - coalesce(train.{x}, 0), 2)"
    for x in SIMILARITY_FEATURES
)
_NEAREST_TWENTY = f"""(
    SELECT later.record_id, later.lapsed,
           min({{'distance': sqrt({_SQUARED_DISTANCE}), 'id': train.record_id, 'vote': train.lapsed}}, 20) AS nearest
    FROM member_years later JOIN member_years train ON train.plan_year = later.plan_year - 1
    WHERE later.plan_year = 2019 AND train.lapsed IN (0, 1)
    GROUP BY later.record_id, later.lapsed
)"""

KNN_LAPSE_VOTES = f"""
SELECT record_id, five[1].id AS nearest_id, five[-1].distance AS last_distance,
       list_sum([n.vote FOR n IN five])::INT AS votes, if(2 * votes > len(five), 1, 0) AS predicted
FROM (SELECT record_id, nearest[:5] AS five FROM {_NEAREST_TWENTY})
"""

KNN_ACCURACY_BY_K = f"""
SELECT k::INT AS k, count(*) AS tested, count(*) FILTER (guess = 1) AS flagged,
       count(*) FILTER (guess = lapsed) AS correct, correct / tested AS accuracy
FROM (
    SELECT k, lapsed, if(list_avg([n.vote FOR n IN nearest[:k]]) > 0.5, 1, 0) AS guess
    FROM (SELECT *, unnest(range(1, 21)) AS k FROM {_NEAREST_TWENTY} WHERE lapsed IN (0, 1))
)
GROUP BY 1
"""
