WITH names AS (
    SELECT iso3_code AS iso3_country, country AS country_name, region AS region_name
    FROM indicator_context
    QUALIFY row_number() OVER (PARTITION BY iso3_code ORDER BY year DESC, country) = 1
)
SELECT iso3_country, country_name, region_name, sector, subsector, source_type, gas, count(*) AS event_count,
    sum(emissions_quantity) AS emission_tonnes, min(start_time) AS first_start, max(start_time) AS last_start
FROM {{ sources.sector_sources }} LEFT JOIN names USING (iso3_country)
WHERE start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY ALL
