WITH leaders AS (SELECT list(country_name ORDER BY position) AS names FROM {{ analytics.top_emitters }})
SELECT emission_year, names[1] AS country_a, names[2] AS country_b,
    max(total) FILTER (country_name = names[1]) AS total_a, max(total) FILTER (country_name = names[2]) AS total_b,
    total_a - total_b AS difference
FROM {{ analytics.facts }} JOIN leaders ON country_name IN (names[1], names[2]) AND len(names) >= 2
GROUP BY emission_year, names
