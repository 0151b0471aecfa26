SELECT country_name, iso3, region_name, emission_year, co2_per_capita,
    sum(co2_per_capita * population) FILTER (population > 0) OVER world
        / sum(population) FILTER (population > 0) OVER world AS world_per_capita,
    co2_per_capita / nullif(world_per_capita, 0) AS relative_to_world
FROM {{ analytics.facts }}
WHERE co2_per_capita IS NOT NULL
WINDOW world AS (PARTITION BY emission_year)
