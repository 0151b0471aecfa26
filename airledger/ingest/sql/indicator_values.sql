-- The latest value of every country, year and indicator, with the country's codes.
WITH latest AS (
    SELECT record ->> '$.country.value' AS country, record ->> '$.indicator.id' AS code,
        try_cast(regexp_extract(record ->> '$.date', '^[0-9]{4}') AS INT) AS year,
        try_cast(record ->> '$.value' AS DOUBLE) AS value
    FROM {{ ingest.page_records }}
    WHERE endpoint = 'indicator' AND country IS NOT NULL AND year BETWEEN 1990 AND 2025
    QUALIFY row_number() OVER (PARTITION BY country, year, code ORDER BY page_id DESC, place DESC) = 1
)
SELECT * FROM latest LEFT JOIN {{ ingest.country_lookup }} USING (country)
