SELECT emission_year,
    (row_number() OVER (PARTITION BY emission_year ORDER BY yoy_change DESC, country_name))::INT AS position,
    country_name, co2_per_capita, earlier.co2_per_capita AS previous_per_capita, yoy_change
FROM (SELECT *, round(co2_per_capita - earlier.co2_per_capita, 6) AS yoy_change FROM {{ analytics.year_pairs }})
WHERE yoy_change > 0
QUALIFY position <= 10
