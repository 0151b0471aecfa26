SELECT *,
    CASE
        WHEN country_count >= 3 AND 1 - correlation ^ 2 >= 1e-9
        THEN correlation * sqrt((country_count - 2) / (1 - correlation ^ 2))
    END AS t_statistic
FROM (
    SELECT emission_year, count(*) AS country_count,
        CASE
            WHEN count(DISTINCT renewable_pct) > 1 AND count(DISTINCT co2_per_capita) > 1
            THEN corr(renewable_pct, co2_per_capita)
        END AS correlation
    FROM {{ analytics.facts }}
    WHERE renewable_pct IS NOT NULL AND co2_per_capita IS NOT NULL
    GROUP BY ALL
)
