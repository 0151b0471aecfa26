SELECT *
FROM (
    SELECT region_name, emission_year, country_name, renewable_pct,
        avg(renewable_pct) OVER (PARTITION BY region_name, emission_year) AS region_mean,
        renewable_pct - region_mean AS deviation
    FROM {{ analytics.facts }}
    WHERE region_name IS NOT NULL AND renewable_pct IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY region_name, emission_year ORDER BY round(abs(deviation), 6) DESC, country_name
) = 1
