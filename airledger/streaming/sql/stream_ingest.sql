SELECT DISTINCT * REPLACE (nullif(concentration, 'NaN') AS concentration)
FROM sensor_readings
WHERE event_time IS NOT NULL
