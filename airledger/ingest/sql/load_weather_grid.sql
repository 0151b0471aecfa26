SELECT concat_ws('_', country, time, latitude + 0, longitude + 0) AS id, *
FROM (
    SELECT split_part(file_name, '_', 1) AS country, time::DATE AS time, latitude, longitude,
        max(t2m) AS temperature_2m, max(tp) AS total_precipitation
    FROM {{ ingest.grid_cells }}
    GROUP BY ALL
)
