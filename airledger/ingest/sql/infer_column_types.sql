WITH loaded AS (
    SELECT path FROM {{ ingest.load_sector_files }} WHERE status = 'loaded'
), named AS (
    SELECT target_table, column_name, declared_type, count(*) AS file_count
    FROM {{ ingest.sector_columns }} SEMI JOIN loaded USING (path)
    GROUP BY ALL
), judged AS (
    SELECT target_table, column_name, count(*) AS filled_cells,
        CASE
            WHEN bool_and(list_contains(fits, 'bigint')) THEN 'bigint'
            WHEN bool_and(list_contains(fits, 'double')) THEN 'double'
            WHEN bool_and(list_contains(fits, 'boolean')) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type
    FROM {{ ingest.sector_cells }} SEMI JOIN loaded USING (path)
    GROUP BY ALL
)
SELECT target_table, column_name, coalesce(declared_type, inferred_type, 'double') AS data_type,
    declared_type IS NOT NULL AS declared, file_count, coalesce(filled_cells, 0) AS filled_cells
FROM named LEFT JOIN judged USING (target_table, column_name)
