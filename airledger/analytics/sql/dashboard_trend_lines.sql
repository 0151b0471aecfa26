SELECT if(income_level = 'High income', 'industrial', 'developing') AS nation_group, emission_year,
    count(*) AS country_count, sum(total) AS total_emissions_mtco2,
    1000000 * sum(total) FILTER (population > 0) / sum(population) FILTER (population > 0) AS tonnes_per_person
FROM {{ analytics.facts }}
WHERE income_level IN ('High income', 'Upper middle income', 'Lower middle income', 'Low income')
GROUP BY ALL
