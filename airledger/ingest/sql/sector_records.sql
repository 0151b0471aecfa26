-- Every line of every sector file, its header included, with its faults and its filled cells by column.
WITH headers AS (
    SELECT path, kind, target_table, count(*) AS width, count(DISTINCT column_name) < count(*) AS bad_header
    FROM {{ ingest.sector_columns }}
    GROUP BY ALL
), named AS (
    SELECT path, line_no, column_name, arg_min(cell, place) AS cell,
        bool_or(NOT list_contains(fits, coalesce(declared_type, 'string'))) AS unfit
    FROM {{ ingest.sector_cells }}
    GROUP BY ALL
), filled AS (
    SELECT path, line_no, bool_or(unfit) AS unfit,
        map_from_entries(list((column_name, regexp_replace(cell, '[\t\n]', ' ', 'g')))) AS value
    FROM named
    GROUP BY ALL
)
SELECT path, line_no, kind, target_table, bad_header, len(cells) > width AS extra_fields,
    coalesce(unfit, false) AS bad_type, value
FROM {{ sources.csv_cells }} JOIN headers USING (path) LEFT JOIN filled USING (path, line_no)
