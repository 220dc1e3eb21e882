"""DuckDB reference queries for the preparation jobs that do not use random sampling."""

from cohortkit.plans.extract_sql import build_unpivot_sql
from cohortkit.plans.preparation import COLUMNS_TO_ENCODE, COLUMNS_TO_SCALE


def _mode_sql(column: str) -> str:
    return f"(SELECT {column} FROM capped WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


IMPUTE_MISSING = f"""
WITH capped AS (SELECT * REPLACE (if(tenure_months > 120, 120, tenure_months) AS tenure_months) FROM member_years)
SELECT record_id, coalesce(tenure_months, avg(tenure_months) OVER ()) AS tenure_months,
       coalesce(risk_score, avg(risk_score) OVER ()) AS risk_score,
       coalesce(satisfaction, avg(satisfaction) OVER ()) AS satisfaction,
       coalesce(competitors, {_mode_sql("competitors")}) AS competitors, coalesce(gender, {_mode_sql("gender")}) AS gender,
       coalesce(sales_channel, {_mode_sql("sales_channel")}) AS sales_channel, coalesce(medical_cost, 0) AS medical_cost,
       (7 - list_count([tenure_months, risk_score, satisfaction, competitors, medical_cost])
          - list_count([gender, sales_channel]))::INT AS was_missing
FROM capped
"""

_BINNING_INPUT = build_unpivot_sql(["age", "medical_cost", "er_visits"])
QUANTILE_BINS = f"""
WITH sorted AS (
    SELECT feature, [10, 5, 7][place + 1] AS q, list(x ORDER BY x) AS xs, count(*) - 1 AS last
    FROM {_BINNING_INPUT} WHERE x IS NOT NULL GROUP BY feature, place
), edges AS (
    SELECT DISTINCT feature, below + (above - below) * (k * last % q) / q AS edge
    FROM (
        SELECT *, xs[k * last // q + 1] AS below, xs[least(k * last // q + 1, last) + 1] AS above
        FROM (SELECT *, unnest(range(q + 1)) AS k FROM sorted)
    )
), bins AS (
    SELECT feature, (row_number() OVER upward - 1)::INT AS bin, edge AS lo, lead(edge, 1, edge) OVER upward AS hi
    FROM edges WINDOW upward AS (PARTITION BY feature ORDER BY edge)
    QUALIFY lo < hi OR bin = 0
)
SELECT bins.*, count(x) AS records, avg(x) AS mean, stddev_samp(x) AS std
FROM bins LEFT JOIN {_BINNING_INPUT} cells ON cells.feature = bins.feature AND x <= hi AND (x > lo OR bin = 0)
GROUP BY ALL
"""

ENCODE_CATEGORIES = f"""
SELECT record_id, feature AS attribute,
       if(x IS NULL, NULL, dense_rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST) - 1)::INT AS code,
       if(code > 0 AND count(DISTINCT x) OVER (PARTITION BY feature) <= 5, feature || '_' || x, NULL) AS indicator
FROM {build_unpivot_sql(COLUMNS_TO_ENCODE, kind="VARCHAR")}
"""


def _training_stat_sql(agg_func: str, column: str) -> str:
    return f"(SELECT {agg_func}({column}) FROM filled WHERE plan_year = 2018)"


def _scale_sql(column: str, offset: str, scale: str) -> str:
    return f"({column} - {offset}) / if({scale} = 0, 1, {scale})"


_L2_NORM = f"sqrt({' + '.join(f'{x} * {x}' for x in COLUMNS_TO_SCALE)})"
_SCALING_EXPRESSIONS = [
    *(
        f"{_scale_sql(x, _training_stat_sql('avg', x), _training_stat_sql('stddev_pop', x))} AS z_{x}"
        for x in COLUMNS_TO_SCALE
    ),
    *(
        f"{_scale_sql(x, _training_stat_sql('min', x), _training_stat_sql('max', x) + ' - ' + _training_stat_sql('min', x))} AS range_{x}"
        for x in COLUMNS_TO_SCALE
    ),
    *(
        f"coalesce({x} / nullif({_L2_NORM}, 0), 0) AS unit_{x}"
        for x in COLUMNS_TO_SCALE
    ),
]
SCALE_FEATURES = f"""
WITH filled AS (
    SELECT record_id, plan_year, {", ".join(f"coalesce({x}, 0)::DOUBLE AS {x}" for x in COLUMNS_TO_SCALE)} FROM member_years
)
SELECT record_id, {", ".join(_SCALING_EXPRESSIONS)} FROM filled
"""

COMPOSITE_TARGET = """
SELECT record_id, score, complete,
       if(score > if(count(DISTINCT score) OVER () > 2, median(score) OVER (), min(score) OVER ()), 1, 0) AS label
FROM (
    SELECT record_id, list_count([outcome_1, outcome_2, outcome_3, outcome_4, outcome_5]) AS known,
           (if(outcome_1 = 1, 5, 0) + if(outcome_2 = 1, 1, 0) + if(outcome_3 = 1, 1, 0) + if(outcome_4 = 1, 1, 0)
               + if(outcome_5 = 1, 1, 0)) / 9 AS score,
           known = 5 AS complete
    FROM member_years WHERE known > 0
)
"""
