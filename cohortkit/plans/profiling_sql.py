"""DuckDB reference queries for the profiling jobs."""

from cohortkit.plans.extract import ATTRIBUTES
from cohortkit.plans.extract_sql import LABELLED, build_unpivot_sql
from cohortkit.plans.profiling import ENROLMENT_CATEGORIES, TESTED_ATTRIBUTES

NUMERIC_PROFILE = f"""
SELECT plan_year, feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM {build_unpivot_sql()} GROUP BY plan_year, feature
"""

CATEGORICAL_PROFILE = f"""
SELECT column_name, value, frequency, frequency / sum(frequency) OVER whole AS share,
       (sum(if(value IS NULL, 0, frequency)) OVER whole)::BIGINT AS filled, count(value) OVER whole AS distinct_values,
       value IS NOT NULL AND frequency = max(if(value IS NULL, 0, frequency)) OVER whole AS is_mode
FROM (
    SELECT column_name, value, count(*) AS frequency
    FROM enrollment UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(ENROLMENT_CATEGORIES)}))
    GROUP BY column_name, value
)
WINDOW whole AS (PARTITION BY column_name)
"""

TEXT_COLUMN_SUMMARY = f"""
SELECT feature AS column_name, sum(n)::BIGINT AS records, sum(if(x IS NULL, 0, n))::BIGINT AS filled,
       count(x) AS distinct_values, first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS top_value,
       max(n) FILTER (x IS NOT NULL) AS top_frequency
FROM (
    SELECT feature, x, count(*) AS n
    FROM {build_unpivot_sql(["member_id", "plan_id", "zip", *ATTRIBUTES], kind="VARCHAR")} GROUP BY feature, x
)
GROUP BY feature
"""

FEATURE_MODES = f"""
SELECT feature AS column_name, x AS value, count(*) AS frequency FROM {build_unpivot_sql()} GROUP BY feature, x
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY feature)
"""

COLUMN_COMPLETENESS = """
WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM member_years) ON COLUMNS(*) INTO NAME column_name VALUE filled
), different AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM member_years) ON COLUMNS(*)
    INTO NAME column_name VALUE distinct_values
)
SELECT column_name, if(column_type = 'VARCHAR', 'text', 'numeric') AS kind,
       (SELECT count(*) FROM member_years) - filled AS nulls,
       100 * filled / (SELECT nullif(count(*), 0) FROM member_years) AS percent_populated,
       distinct_values, distinct_values = 1 AS is_constant
FROM (DESCRIBE member_years) JOIN filled USING (column_name) JOIN different USING (column_name)
"""

FEATURE_COVERAGE_BY_YEAR = f"""
SELECT plan_year, feature AS column_name, count(*) - count(x) AS nulls, 100 * count(x) / count(*) AS percent_populated
FROM {build_unpivot_sql()} GROUP BY plan_year, feature
"""

FEATURE_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT feature, count(x) AS n, min(x) - if(min(x) = max(x), 0.5, 0) AS a, max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM {build_unpivot_sql()} GROUP BY feature HAVING n > 0
), counts AS (
    SELECT feature, least(floor(10 * (x - a) / (b - a)), 9) AS bin, count(x) AS records
    FROM {build_unpivot_sql()} JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin::INT AS bin, a + bin * (b - a) / 10 AS lo, a + (bin + 1) * (b - a) / 10 AS hi,
       coalesce(records, 0) AS records, coalesce(records, 0) / n / ((b - a) / 10) AS density
FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
"""

CORRELATION_MATRIX = f"""
SELECT feature_a, feature_b, count(x) AS n, covar_samp(x, y) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       coalesce(sqrt(sum((x - y) * (x - y))), 0) AS euclidean, coalesce(sum(abs(x - y)), 0) AS manhattan
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           if(b.x IS NULL, NULL, a.x) AS x, if(a.x IS NULL, NULL, b.x) AS y
    FROM {build_unpivot_sql()} a JOIN {build_unpivot_sql()} b USING (record_id)
)
GROUP BY feature_a, feature_b
"""

LAPSE_CONTINGENCY_TABLE = f"""
WITH cells AS (
    SELECT feature, x AS level, lapsed, count(*) AS n
    FROM {build_unpivot_sql(TESTED_ATTRIBUTES, LABELLED, "VARCHAR")} WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, level, lapsed, coalesce(n, 0) AS observed, level_total * class_total / total AS expected
FROM (SELECT feature, level, sum(n) AS level_total FROM cells GROUP BY ALL)
JOIN (SELECT feature, lapsed, sum(n) AS class_total FROM cells GROUP BY ALL) USING (feature)
JOIN (SELECT feature, sum(n) AS total FROM cells GROUP BY ALL) USING (feature)
LEFT JOIN cells USING (feature, level, lapsed)
"""

LAPSE_FEATURE_CONTRAST = f"""
SELECT feature, avg(x) FILTER (records.lapsed = 0) AS stayed, avg(x) FILTER (records.lapsed = 1) AS lapsed
FROM {build_unpivot_sql()} records WHERE records.lapsed IN (0, 1) GROUP BY feature
"""

MARKET_PERSONS_BY_YEAR = """
SELECT market, count(DISTINCT person_id) FILTER (plan_year = 2018) AS persons_2018,
       count(DISTINCT person_id) FILTER (plan_year = 2019) AS persons_2019,
       count(DISTINCT person_id) FILTER (plan_year = 2020) AS persons_2020
FROM member_years GROUP BY market
"""
