WITH months AS (
    SELECT country, date_trunc('month', time)::DATE AS month_start, count(*) AS cell_count,
        weighted_avg(temperature_2m, cos(radians(latitude))) AS temperature_k,
        weighted_avg(total_precipitation, cos(radians(latitude))) AS precipitation_m
    FROM {{ ingest.load_weather_grid }}
    GROUP BY 1, 2
)
SELECT *, temperature_k - avg(temperature_k) OVER (PARTITION BY country, month(month_start)) AS temperature_anomaly
FROM months
