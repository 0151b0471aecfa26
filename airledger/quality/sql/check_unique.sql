SELECT table_name, country, year, iso3_country, subsector, gas, start_time, source_id, parent_name, occurrences
FROM (
    SELECT 'national_totals' AS table_name, country, year, count(*) AS occurrences
    FROM national_totals
    WHERE country IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sector_country' AS table_name, iso3_country, subsector, gas, start_time, count(*) AS occurrences
    FROM sector_country
    WHERE iso3_country IS NOT NULL AND subsector IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sector_sources' AS table_name, source_id, gas, start_time, count(*) AS occurrences
    FROM sector_sources
    WHERE source_id IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sector_ownership' AS table_name, source_id, parent_name, count(*) AS occurrences
    FROM sector_ownership
    WHERE source_id IS NOT NULL AND parent_name IS NOT NULL
    GROUP BY ALL
)
WHERE occurrences > 1
