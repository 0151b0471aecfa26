WITH loaded AS (
    SELECT * FROM {{ ingest.load_sector_files }} WHERE status = 'loaded'
), sizes AS (
    SELECT target_table, count(*) AS files_loaded, sum(rows_loaded)::BIGINT AS row_count FROM loaded GROUP BY ALL
), widths AS (
    SELECT target_table, (count(DISTINCT column_name) + 1)::INT AS column_count
    FROM {{ ingest.sector_columns }} SEMI JOIN loaded USING (path)
    GROUP BY ALL
), sums AS (
    SELECT 'ct_' || sector || '_' || kind AS target_table, sum(emissions_quantity) AS emissions_sum
    FROM {{ ingest.loaded_sector_rows }}
    GROUP BY ALL
)
SELECT target_table AS table_name, files_loaded, row_count, column_count, emissions_sum
FROM sizes JOIN widths USING (target_table) LEFT JOIN sums USING (target_table)
UNION ALL
SELECT 'national_totals', (SELECT count(DISTINCT path) FROM landing_lines WHERE starts_with(path, 'totals/')),
    count(*), 3, sum(emissions_mtco2)
FROM {{ ingest.load_national_totals }}
