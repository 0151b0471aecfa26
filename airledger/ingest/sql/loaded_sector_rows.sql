-- The typed records of the sector files without a fault, of all kinds.
SELECT kind, split_part(path, '/', 2) AS sector,
    try_cast(value['source_id'] AS BIGINT) AS source_id, value['source_name'] AS source_name,
    value['source_type'] AS source_type, value['iso3_country'] AS iso3_country, value['subsector'] AS subsector,
    try_cast(trim(value['start_time']) AS TIMESTAMP) AS start_time,
    try_cast(trim(value['end_time']) AS TIMESTAMP) AS end_time,
    try_cast(value['lat'] AS DOUBLE) AS lat, try_cast(value['lon'] AS DOUBLE) AS lon, value['gas'] AS gas,
    try_cast(value['emissions_quantity'] AS DOUBLE) AS emissions_quantity,
    try_cast(value['activity'] AS DOUBLE) AS activity,
    try_cast(trim(value['modified_date']) AS TIMESTAMP) AS modified_date,
    value['parent_name'] AS parent_name, split_part(path, '/', 3) AS _source_file
FROM {{ ingest.sector_records }}
QUALIFY line_no > 1 AND NOT bool_or(bad_header OR extra_fields OR bad_type) OVER (PARTITION BY path)
