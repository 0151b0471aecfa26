WITH changes AS (
    SELECT country_name, emission_year, round(co2_per_capita - earlier.co2_per_capita, 6) AS yoy_change,
        round(quantile_cont(yoy_change, 0.05) OVER (), 9) AS low,
        round(quantile_cont(yoy_change, 0.95) OVER (), 9) AS high
    FROM {{ analytics.year_pairs }}
)
SELECT country_name, emission_year, yoy_change, if(yoy_change <= low, 'low', 'high') AS tail,
    if(yoy_change <= low, low, high) AS threshold
FROM changes
WHERE yoy_change <= low OR yoy_change >= high
