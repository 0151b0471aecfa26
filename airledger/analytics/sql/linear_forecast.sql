WITH lines AS (
    SELECT country_name, count(*) AS year_count, max(emission_year) AS last_year,
        regr_slope(total, emission_year) AS slope, regr_intercept(total, emission_year) AS intercept
    FROM {{ analytics.facts }}
    GROUP BY ALL
    HAVING year_count >= 2
)
SELECT country_name, last_year + horizon AS forecast_year, horizon,
    intercept + slope * forecast_year AS forecast_mtco2, year_count
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS horizon FROM lines)
