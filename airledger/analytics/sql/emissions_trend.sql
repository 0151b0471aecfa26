SELECT country_name, count(*) AS year_count, min(emission_year) AS first_year, max(emission_year) AS last_year,
    avg(total) AS mean_mtco2, CASE WHEN count(*) > 1 THEN regr_slope(total, emission_year) END AS slope,
    CASE WHEN abs(slope) <= 0.01 * abs(mean_mtco2) THEN 'flat'
        WHEN slope > 0 THEN 'up' WHEN slope < 0 THEN 'down' END AS trend
FROM {{ analytics.facts }}
GROUP BY country_name
