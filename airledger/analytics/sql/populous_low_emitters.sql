SELECT country_name, emission_year, co2_per_capita, population, total_emissions_mtco2,
    quantile_cont(co2_per_capita, 0.5) OVER (PARTITION BY emission_year) AS median_per_capita,
    quantile_cont(population, 0.75) OVER (PARTITION BY emission_year) AS population_p75
FROM {{ analytics.facts }}
WHERE co2_per_capita IS NOT NULL AND population IS NOT NULL
QUALIFY co2_per_capita < median_per_capita AND population >= population_p75
