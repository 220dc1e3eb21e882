"""DuckDB reference query for the census job."""

AREA_RATIOS = """
SELECT zip, population::BIGINT AS population, disabled / nullif(population, 0) AS disabled_ratio,
       mid_earners / nullif(adults, 0) AS mid_earner_ratio, high_earners / nullif(adults, 0) AS high_earner_ratio,
       graduates / nullif(adults, 0) AS graduate_ratio,
       (widowed + divorced) / nullif(adults, 0) AS widowed_divorced_ratio,
       food_aid / nullif(households, 0) AS food_aid_ratio, couples / nullif(households, 0) AS couple_ratio,
       living_alone / nullif(households, 0) AS living_alone_ratio, transit_users / nullif(commuters, 0) AS transit_ratio
FROM (
    SELECT if(length(zip) < 5, lpad(zip, 5, '0'), zip) AS zip,
           coalesce(sum(COLUMNS(* EXCLUDE (zip, census_year, state))), 0)
    FROM area_census WHERE census_year = 2016 GROUP BY 1
)
"""
