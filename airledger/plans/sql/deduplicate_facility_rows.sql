SELECT source_id, gas, start_time, iso3_country, emissions_quantity, modified_date, count(*) OVER report AS row_count
FROM {{ sources.sector_sources }}
WHERE source_id IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
WINDOW report AS (PARTITION BY source_id, gas, start_time)
QUALIFY row_number() OVER (
    report ORDER BY modified_date DESC NULLS LAST, emissions_quantity DESC NULLS LAST, iso3_country DESC NULLS LAST
) = 1
