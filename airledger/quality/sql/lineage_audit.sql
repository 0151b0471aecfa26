SELECT iso3_country, sector, emission_year, _source_file, count(*) AS row_count,
    sum(emissions_quantity) AS emission_tonnes, max(modified_date) AS last_modified,
    count(*) OVER (PARTITION BY iso3_country, sector, emission_year) AS file_count
FROM {{ sources.sector_country }}
WHERE gas = 'co2' AND iso3_country IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY iso3_country, sector, emission_year, _source_file
