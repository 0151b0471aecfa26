WITH files AS (
    SELECT file_name, min(time) AS first_time, max(time) AS last_time, count(DISTINCT time) AS time_steps,
        count(*) - count(DISTINCT time) AS repeated_steps,
        date_diff('month', min(time), max(time)) + 1 - count(DISTINCT date_trunc('month', time)) AS absent_months
    FROM weather_grids
    GROUP BY ALL
), steps AS (
    SELECT DISTINCT ON (file_name, time) * FROM weather_grids
)
SELECT files.*, count(latitude) AS cell_count, count(latitude) - count(t2m) AS missing_temperature_2m,
    count(latitude) - count(tp) AS missing_total_precipitation
FROM files LEFT JOIN (WITH weather_grids AS (FROM steps) FROM {{ ingest.grid_cells }}) USING (file_name)
GROUP BY ALL
