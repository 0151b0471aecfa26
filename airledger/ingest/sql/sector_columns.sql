-- Every header cell of every sector file, cleaned, with its place and its declared type.
WITH header_cells AS (
    SELECT path, kind, target_table, generate_subscripts(cells, 1) AS place,
        regexp_replace(lower(trim(unnest(cells))), '[ *-]', '_', 'g') AS column_name
    FROM {{ sources.csv_cells }} JOIN {{ ingest.landing_manifest }} USING (path)
    WHERE line_no = 1 AND kind IS NOT NULL
)
SELECT *,
    CASE
        WHEN column_name = 'year' THEN 'int'
        WHEN column_name = 'source_id' THEN 'bigint'
        WHEN column_name IN ('start_time', 'end_time', 'created_date', 'modified_date') THEN 'timestamp'
        WHEN column_name IN (
            'emissions_quantity', 'lat', 'lon', 'activity', 'emissions_factor', 'capacity_factor', 'emissions_mtco2'
        ) THEN 'double'
        WHEN column_name = 'capacity' AND kind = 'confidence' THEN 'string'
    END AS declared_type
FROM header_cells
