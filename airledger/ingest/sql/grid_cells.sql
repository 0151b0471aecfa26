-- Every delivered cell that has both coordinates, repeats included.
WITH grid_rows AS (
    SELECT file_name, time, longitude, unnest(latitude) AS latitude, unnest(t2m) AS t2m, unnest(tp) AS tp
    FROM weather_grids
), grid_points AS (
    SELECT file_name, time, latitude, unnest(longitude) AS longitude, unnest(t2m) AS t2m, unnest(tp) AS tp
    FROM grid_rows
)
SELECT file_name, time, latitude, longitude, nullif(t2m, 'NaN') AS t2m, nullif(tp, 'NaN') AS tp
FROM grid_points
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
