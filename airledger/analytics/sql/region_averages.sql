SELECT region_name, emission_year, count(*) AS country_count, avg(gdp_usd) AS avg_gdp_usd,
    avg(population) AS avg_population
FROM {{ analytics.facts }}
WHERE region_name IS NOT NULL
GROUP BY ALL
