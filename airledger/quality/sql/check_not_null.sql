SELECT source_id, iso3_country, subsector, start_time, gas, emissions_quantity, sector, _source_file,
    concat_ws(
        ',',
        CASE WHEN source_id IS NULL THEN 'source_id' END,
        CASE WHEN iso3_country IS NULL THEN 'iso3_country' END,
        CASE WHEN subsector IS NULL THEN 'subsector' END,
        CASE WHEN start_time IS NULL THEN 'start_time' END,
        CASE WHEN gas IS NULL THEN 'gas' END,
        CASE WHEN emissions_quantity IS NULL THEN 'emissions_quantity' END
    ) AS null_columns
FROM {{ sources.sector_sources }}
WHERE null_columns <> ''
