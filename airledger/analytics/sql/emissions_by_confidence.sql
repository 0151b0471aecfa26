WITH ratings AS (
    SELECT sector, source_id, year(start_time)::INT AS emission_year,
        arg_min(label, list_position(['very low', 'low', 'medium', 'high', 'very high'], label)) AS lowest
    FROM (SELECT *, lower(trim(capacity, ' ')) AS label FROM sector_confidence)
    GROUP BY ALL
)
SELECT sector, gas, emission_year, coalesce(lowest, 'unrated') AS rating, count(*) AS row_count,
    count(DISTINCT source_id) AS facility_count, sum(emissions_quantity) AS emission_tonnes
FROM {{ sources.sector_sources }} LEFT JOIN ratings USING (sector, source_id, emission_year)
WHERE gas IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY ALL
