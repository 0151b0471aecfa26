WITH dated AS (
    SELECT *, max(emission_year) OVER (PARTITION BY country_name) - 5 AS cutoff_year FROM {{ analytics.facts }}
), lines AS (
    SELECT country_name, count(*) AS fit_count,
        regr_slope(total, emission_year) AS slope, regr_intercept(total, emission_year) AS intercept
    FROM dated
    WHERE emission_year <= cutoff_year
    GROUP BY ALL
    HAVING fit_count >= 2
)
SELECT country_name, cutoff_year, fit_count, count(*) AS test_count,
    avg(intercept + slope * emission_year - total) AS mean_error,
    avg(abs(intercept + slope * emission_year - total)) AS mean_absolute_error
FROM dated JOIN lines USING (country_name)
WHERE emission_year > cutoff_year
GROUP BY ALL
