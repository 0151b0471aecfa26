SELECT *
FROM {{ plans.inventory_rows }}
NATURAL LEFT JOIN (
    SELECT iso3_country, sector, subsector, emission_year, gas,
        count(DISTINCT source_id) AS facility_count, sum(capacity) AS sources_emission_tonnes
    FROM {{ sources.sector_sources }}
    GROUP BY ALL
)
WHERE sector = 'waste'
