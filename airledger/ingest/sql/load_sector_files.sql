WITH files AS (
    SELECT path, target_table, bad_header, count(*) - 1 AS records, count(*) FILTER (extra_fields OR bad_type) AS bad
    FROM {{ ingest.sector_records }}
    GROUP BY ALL
)
SELECT path, target_table,
    CASE WHEN bad_header THEN 'bad_header' WHEN bad > 0 THEN 'bad_records' ELSE 'loaded' END AS status,
    records, CASE WHEN NOT bad_header THEN bad END AS bad_records,
    CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM files
