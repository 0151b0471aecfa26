WITH facilities AS (
    SELECT sector, subsector, source_type, activity_units, emission_year, source_id,
        sum(emissions_quantity) AS emission_tonnes, sum(activity) AS activity
    FROM {{ analytics.current_reports }}
    WHERE gas = 'co2' AND activity > 0 AND emissions_quantity IS NOT NULL AND source_id IS NOT NULL
        AND subsector IS NOT NULL AND source_type IS NOT NULL AND activity_units IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, emission_tonnes / activity AS intensity,
        sum(emission_tonnes) OVER peers / sum(activity) OVER peers AS peer_intensity
    FROM facilities
    WINDOW peers AS (PARTITION BY sector, subsector, source_type, activity_units, emission_year)
)
SELECT *, emission_tonnes - peer_intensity * activity AS excess_tonnes
FROM compared
WHERE peer_intensity > 0 AND intensity > 1.25 * peer_intensity
