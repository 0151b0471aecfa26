SELECT emission_year, sector, gas, count(*) AS row_count, count(DISTINCT source_id) AS facility_count,
    sum(emissions_quantity) AS emission_tonnes
FROM (SELECT DISTINCT * FROM {{ sources.sector_sources }})
WHERE iso3_country IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY ALL
