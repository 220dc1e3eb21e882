"""DuckDB SQL reference queries for the screening jobs that do not fit a model."""

from cohortkit.plans.extract import ATTRIBUTES, FEATURES
from cohortkit.plans.extract_sql import LABELLED, build_unpivot_sql
from cohortkit.plans.profiling_sql import CORRELATION_MATRIX

_NUMERIC_VALUES = f"""(
    SELECT * FROM {build_unpivot_sql(FEATURES, LABELLED)}
    JOIN (
        SELECT feature, count(*) > 2 AS continuous
        FROM (SELECT DISTINCT feature, x FROM {build_unpivot_sql(FEATURES, LABELLED)}) GROUP BY feature
    ) USING (feature)
)"""
_EVENT_COUNTS = (
    "count(*) FILTER (lapsed = 1) AS events, count(*) FILTER (lapsed = 0) AS non_events"
)
_WOE_IV_QUERY = """
SELECT * EXCLUDE (e, g), sum((e - g) * woe) OVER (PARTITION BY feature) AS iv
FROM (
    SELECT *, events / greatest(sum(events) OVER (PARTITION BY feature), 1) AS e,
           non_events / greatest(sum(non_events) OVER (PARTITION BY feature), 1) AS g,
           CASE WHEN events > 0 AND non_events > 0 THEN ln(e / g) ELSE 0 END AS woe
    FROM bins
)
"""

WOE_CATEGORICAL = f"""
WITH bins AS (
    SELECT feature, level, {_EVENT_COUNTS}, avg(lapsed) AS event_rate
    FROM (
        SELECT feature, x AS level, lapsed FROM {build_unpivot_sql(ATTRIBUTES, LABELLED, "VARCHAR")}
        UNION ALL
        SELECT feature, if(x = floor(x), x::BIGINT::VARCHAR, x::VARCHAR), lapsed FROM {_NUMERIC_VALUES} WHERE NOT continuous
    )
    GROUP BY feature, level
)
{_WOE_IV_QUERY}
"""

WOE_MONOTONIC_BINS = f"""
WITH cells AS (SELECT feature, x, lapsed FROM {_NUMERIC_VALUES} WHERE continuous),
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) - 1 AS last, min(x) AS low, median(x) AS middle, max(x) AS high
    FROM cells WHERE x IS NOT NULL GROUP BY feature
), candidates AS (
    SELECT feature, q, list(below + (above - below) * (k * last % q) / q ORDER BY k) AS edges
    FROM (
        SELECT feature, q, k, last, xs[k * last // q + 1] AS below, xs[least(k * last // q + 1, last) + 1] AS above
        FROM (SELECT *, unnest(range(q + 1)) AS k FROM (SELECT *, unnest(range(2, 21)) AS q FROM sorted))
    )
    GROUP BY feature, q HAVING list_unique(edges) = q + 1
), rates AS (
    SELECT feature, q, len(list_filter(edges[2:-2], lambda edge: edge < x)) AS bin, sum(lapsed) / count(*) AS rate
    FROM cells JOIN candidates USING (feature) WHERE x IS NOT NULL GROUP BY feature, q, bin
), accepted AS (
    SELECT feature, q
    FROM (SELECT *, sign(rate - lag(rate) OVER (PARTITION BY feature, q ORDER BY bin)) AS move FROM rates)
    GROUP BY feature, q HAVING count(*) < q OR count(DISTINCT move) = 1
    QUALIFY q = max(q) OVER (PARTITION BY feature)
), chosen AS (
    SELECT feature, coalesce(edges, list_sort(list_distinct([1, low / 2, middle, high]))) AS edges
    FROM sorted LEFT JOIN (SELECT * FROM accepted JOIN candidates USING (feature, q)) USING (feature)
), bins AS (
    SELECT feature,
           if(place IS NULL, 0, row_number() OVER (PARTITION BY feature ORDER BY place NULLS LAST))::INT AS bin,
           min(x) AS min_value, max(x) AS max_value, {_EVENT_COUNTS}
    FROM (
        SELECT *, if(x IS NULL, NULL, len(list_filter(edges[2:-2], lambda edge: edge < x))) AS place
        FROM cells JOIN chosen USING (feature)
    )
    GROUP BY feature, place
)
{_WOE_IV_QUERY}
"""

INFORMATION_VALUE_RANKING = f"""
SELECT feature, method, count(*)::INT AS bins, max(iv) AS iv,
       (row_number() OVER (ORDER BY round(max(iv), 9) DESC, feature))::INT AS iv_rank
FROM (
    SELECT feature, 'monotonic' AS method, iv FROM ({WOE_MONOTONIC_BINS})
    UNION ALL SELECT feature, 'categorical', iv FROM ({WOE_CATEGORICAL})
)
GROUP BY feature, method
"""

PRUNE_CORRELATED = f"""
SELECT feature, count(*) FILTER (abs(r) > 0.6)::INT AS strong_pairs, strong_pairs > 0 AS dropped,
       first(other ORDER BY round(abs(r), 9) DESC, place) FILTER (r IS NOT NULL) AS partner,
       first(r ORDER BY round(abs(r), 9) DESC, place) FILTER (r IS NOT NULL) AS correlation
FROM (
    SELECT feature_a AS feature, feature_b AS other, list_position({list(FEATURES)}, feature_b) AS place,
           if(place < list_position({list(FEATURES)}, feature_a), correlation, NULL) AS r
    FROM ({CORRELATION_MATRIX})
)
GROUP BY feature
"""
