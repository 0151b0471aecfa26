-- Every filled cell of every sector record, with its column and the list of types that it fits.
WITH record_cells AS (
    SELECT path, line_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM {{ sources.csv_cells }}
    WHERE line_no > 1
)
SELECT *, trim(cell, ' ') AS bare, list_filter([
    'string',
    CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') AND try_cast(bare AS INT) IS NOT NULL THEN 'int' END,
    CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') AND try_cast(bare AS BIGINT) IS NOT NULL THEN 'bigint' END,
    CASE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(bare AS DOUBLE))
        THEN 'double'
    END,
    CASE WHEN lower(bare) IN ('true', 'false') THEN 'boolean' END,
    CASE
        WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND try_cast(bare AS TIMESTAMP) IS NOT NULL
        THEN 'timestamp'
    END
], lambda name: name IS NOT NULL) AS fits
FROM record_cells JOIN {{ ingest.sector_columns }} USING (path, place)
WHERE cell NOT IN (
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NaN', 'nan', '-NaN', '-nan',
    'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)
