SELECT iso3_country, sector, subsector, gas, emission_year,
    sum(emissions_quantity) FILTER (origin = 'country') AS country_tonnes,
    sum(emissions_quantity) FILTER (origin = 'facility') AS facility_tonnes,
    count(DISTINCT source_id) AS facility_count, facility_tonnes / nullif(country_tonnes, 0) AS coverage
FROM (
    SELECT 'country' AS origin, * FROM {{ sources.sector_country }}
    UNION ALL BY NAME
    SELECT 'facility' AS origin, * FROM {{ sources.sector_sources }}
)
WHERE sector IN ('power', 'transportation', 'waste') AND iso3_country IS NOT NULL AND subsector IS NOT NULL
    AND gas IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY iso3_country, sector, subsector, gas, emission_year
