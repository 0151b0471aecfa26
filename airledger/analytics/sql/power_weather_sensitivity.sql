WITH temperatures AS (
    SELECT latitude, longitude, date_trunc('month', time) AS month, max(t2m) AS kelvin
    FROM {{ ingest.grid_cells }}
    GROUP BY ALL
)
SELECT source_id, count(*) AS observation_count, avg(kelvin) AS mean_temperature_k,
    CASE WHEN count(DISTINCT kelvin) > 1 THEN regr_slope(emissions_quantity, kelvin) END AS tonnes_per_kelvin,
    CASE
        WHEN count(DISTINCT kelvin) > 1 AND count(DISTINCT emissions_quantity) > 1 THEN corr(emissions_quantity, kelvin)
    END AS correlation
FROM {{ sources.sector_sources }}
JOIN temperatures ON latitude = floor(lat * 4 + 0.5) / 4 AND longitude = floor(lon * 4 + 0.5) / 4
    AND month = date_trunc('month', start_time) AND month = date_trunc('month', end_time)
WHERE sector = 'power' AND gas = 'co2' AND source_id IS NOT NULL AND emissions_quantity IS NOT NULL
    AND kelvin IS NOT NULL
GROUP BY ALL
