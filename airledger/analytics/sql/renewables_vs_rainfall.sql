WITH boxes AS (
    SELECT country AS box, year(month_start) AS year, avg(precipitation_m) AS precipitation_m
    FROM {{ analytics.weather_country_month }}
    GROUP BY ALL
    HAVING count(precipitation_m) = 12
), years AS (
    SELECT country_name, emission_year, renewable_pct, precipitation_m
    FROM {{ analytics.facts }}
    JOIN indicator_emissions AS codes ON codes.country = country_name AND codes.year = emission_year
    JOIN boxes ON box = lower(iso2_code) AND boxes.year = emission_year
), changes AS (
    SELECT years.country_name, years.renewable_pct - earlier.renewable_pct AS share,
        1000 * (years.precipitation_m - earlier.precipitation_m) AS rain
    FROM years JOIN years AS earlier
        ON earlier.country_name = years.country_name AND earlier.emission_year + 1 = years.emission_year
)
SELECT country_name, count(*) AS change_count,
    CASE WHEN max(rain) > min(rain) THEN regr_slope(share, rain) END AS points_per_daily_mm,
    CASE WHEN max(rain) > min(rain) AND max(share) > min(share) THEN corr(share, rain) END AS correlation
FROM changes
WHERE share IS NOT NULL
GROUP BY 1
