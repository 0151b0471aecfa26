WITH gaps AS (
    SELECT sensor_id, event_time AS silent_from,
        coalesce(lead(event_time) OVER sensor, max(event_time) OVER ()) AS silent_until,
        lead(event_time) OVER sensor IS NULL AS still_silent
    FROM sensor_readings
    WHERE event_time IS NOT NULL
    WINDOW sensor AS (PARTITION BY sensor_id ORDER BY event_time)
)
SELECT *, epoch(silent_until - silent_from) / 60 AS minutes FROM gaps WHERE minutes > 60
