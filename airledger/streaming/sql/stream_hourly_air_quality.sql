SELECT iso3_country, pollutant, date_trunc('hour', event_time) AS hour_start, count(*) AS reading_count,
    count(DISTINCT sensor_id) AS sensor_count, avg(concentration) AS mean_concentration,
    max(concentration) AS max_concentration
FROM {{ streaming.stream_ingest }}
WHERE iso3_country IS NOT NULL AND pollutant IS NOT NULL AND concentration >= 0
GROUP BY ALL
