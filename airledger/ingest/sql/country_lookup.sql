WITH names AS (
    SELECT record ->> '$.name' AS country, arg_max(record, (page_id, place)) AS latest, count(*) AS record_count
    FROM {{ ingest.page_records }}
    WHERE endpoint = 'country' AND country IS NOT NULL
    GROUP BY country
)
SELECT country, coalesce(latest ->> '$.iso2Code', '') AS iso2_code, coalesce(latest ->> '$.id', '') AS iso3_code,
    coalesce(latest ->> '$.region.value', '') AS region,
    coalesce(latest ->> '$.incomeLevel.value', '') AS income_level, record_count
FROM names
