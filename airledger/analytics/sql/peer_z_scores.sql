SELECT country_name, emission_year, income_level, co2_per_capita,
    CASE
        WHEN count(DISTINCT co2_per_capita) OVER peers > 1
        THEN (co2_per_capita - avg(co2_per_capita) OVER peers) / stddev_samp(co2_per_capita) OVER peers
    END AS z_score,
    coalesce(abs(z_score) > 2, false) AS is_outlier
FROM {{ analytics.facts }}
WHERE income_level IS NOT NULL AND co2_per_capita IS NOT NULL
WINDOW peers AS (PARTITION BY income_level, emission_year)
