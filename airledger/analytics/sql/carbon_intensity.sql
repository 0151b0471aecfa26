SELECT country_name, emission_year, total / gdp_usd * 1e12 AS tonnes_per_million_usd,
    (rank() OVER (PARTITION BY emission_year ORDER BY total / gdp_usd DESC))::INT AS intensity_rank
FROM {{ analytics.facts }}
WHERE gdp_usd > 0
