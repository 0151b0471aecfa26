WITH layouts(kind, names) AS (
    VALUES
        ('country', 'iso3_country sector subsector start_time end_time gas emissions_quantity modified_date'),
        ('sources', 'iso3_country sector subsector start_time end_time gas emissions_quantity modified_date'),
        ('sources', 'source_id source_name source_type lat lon activity capacity'),
        ('ownership', 'source_id source_name iso3_country source_subsector'),
        ('ownership', 'parent_name parent_entity_type overall_share_percent'),
        ('confidence', 'source_id start_time capacity modified_date')
), usual AS (
    SELECT path, unnest(string_split(names, ' ')) AS column_name
    FROM {{ ingest.landing_manifest }} JOIN layouts USING (kind)
), present AS (
    SELECT path, column_name, min(place) AS place FROM {{ ingest.sector_columns }} GROUP BY ALL
)
SELECT path, column_name, 'added' AS drift, NULL::BIGINT AS unfit_cells
FROM present ANTI JOIN usual USING (path, column_name)
UNION ALL
SELECT path, column_name, 'missing', NULL FROM usual ANTI JOIN present USING (path, column_name)
UNION ALL
SELECT path, column_name, 'retyped', count(*)
FROM {{ ingest.sector_cells }}
SEMI JOIN usual USING (path, column_name)
SEMI JOIN present USING (path, place)
SEMI JOIN (SELECT * FROM {{ ingest.sector_records }} WHERE NOT extra_fields) USING (path, line_no)
WHERE NOT list_contains(
    fits, coalesce(declared_type, if(column_name IN ('capacity', 'overall_share_percent'), 'double', 'string'))
)
GROUP BY ALL
