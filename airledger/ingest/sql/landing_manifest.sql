WITH files AS (
    SELECT path, sum(strlen(line) + 1)::BIGINT AS size_bytes, string_split(path, '/') AS parts
    FROM landing_lines
    GROUP BY path
), routed AS (
    SELECT *,
        CASE
            WHEN len(parts) = 3 AND parts[1] = 'sectors' AND ends_with(path, '.csv')
                AND parts[2] IN ('agriculture', 'buildings', 'power', 'transportation', 'waste')
            THEN parts[2]
        END AS sector,
        replace(parts[3][:-5], '_v5_6_0', '') AS name,
        CASE
            WHEN sector IS NULL THEN NULL
            WHEN ends_with(name, 'country_emissions') THEN 'country'
            WHEN ends_with(name, 'emissions_sources') THEN 'sources'
            WHEN ends_with(name, 'emissions_sources_ownership') THEN 'ownership'
            WHEN ends_with(name, 'emissions_sources_confidence') THEN 'confidence'
        END AS kind
    FROM files
)
SELECT path, sector, kind, 'ct_' || sector || '_' || kind AS target_table, size_bytes,
    size_bytes > 524288000 AS over_limit,
    CASE WHEN sector IS NULL THEN 'ignored' WHEN kind IS NULL THEN 'unknown_name' ELSE 'ready' END AS status
FROM routed
