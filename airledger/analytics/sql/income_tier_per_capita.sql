SELECT income_level, emission_year, count(*) AS country_count, avg(co2_per_capita) AS avg_co2_per_capita
FROM {{ analytics.facts }}
WHERE income_level IS NOT NULL AND co2_per_capita IS NOT NULL
GROUP BY ALL
