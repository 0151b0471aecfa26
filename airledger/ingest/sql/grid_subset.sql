SELECT file_name, time, latitude, longitude, max(t2m) AS temperature_2m, max(tp) AS total_precipitation
FROM {{ ingest.grid_cells }}
WHERE year(time) BETWEEN 2020 AND 2023 AND latitude BETWEEN 50 AND 61 AND longitude BETWEEN -8 AND 2
GROUP BY ALL
