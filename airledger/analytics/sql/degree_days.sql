WITH months AS (
    SELECT country, date_trunc('month', time) AS month_start,
        weighted_avg(greatest(291.15 - temperature_2m, 0), cos(radians(latitude))) AS too_cold,
        weighted_avg(greatest(temperature_2m - 291.15, 0), cos(radians(latitude))) AS too_warm
    FROM {{ ingest.load_weather_grid }}
    WHERE temperature_2m IS NOT NULL
    GROUP BY 1, 2
)
SELECT country, year(month_start)::INT AS year, sum(too_cold * day(last_day(month_start))) AS heating_degree_days,
    sum(too_warm * day(last_day(month_start))) AS cooling_degree_days
FROM months
GROUP BY 1, 2
HAVING count(*) = 12
