SELECT country_name, emission_year, co2_per_capita, total_emissions_mtco2,
    (rank() OVER (PARTITION BY emission_year ORDER BY co2_per_capita DESC))::INT AS per_capita_rank,
    (rank() OVER (PARTITION BY emission_year ORDER BY total DESC))::INT AS total_rank,
    total_rank - per_capita_rank AS rank_shift
FROM {{ analytics.facts }}
WHERE co2_per_capita IS NOT NULL
