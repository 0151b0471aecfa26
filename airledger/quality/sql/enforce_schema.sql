SELECT path,
    CASE
        WHEN bad_header THEN 'bad_header'
        WHEN extra_fields THEN 'extra_fields'
        WHEN bad_type THEN 'bad_type'
        WHEN value[if(kind = 'country', 'iso3_country', 'source_id')] IS NULL THEN 'missing_key'
        ELSE 'valid'
    END AS outcome,
    count(*) AS record_count
FROM {{ ingest.sector_records }}
WHERE line_no > 1
GROUP BY ALL
