WITH incoming AS (
    SELECT *
    FROM {{ ingest.load_facility_rows }}
    WHERE source_id IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_id, gas, start_time
        ORDER BY modified_date DESC NULLS LAST, emissions_quantity DESC NULLS LAST
    ) = 1
), compared AS (
    SELECT source_id, gas, start_time, held, incoming,
        CASE
            WHEN held.source_id IS NULL THEN 'inserted'
            WHEN incoming.source_id IS NULL THEN 'kept'
            WHEN coalesce(incoming.modified_date, '-infinity') < held.modified_date THEN 'stale'
            ELSE 'updated'
        END AS action
    FROM {{ plans.deduplicate_facility_rows }} AS held FULL JOIN incoming USING (source_id, gas, start_time)
)
SELECT source_id, gas, start_time,
    if(action IN ('kept', 'stale'), held.emissions_quantity, incoming.emissions_quantity) AS emissions_quantity,
    if(action IN ('kept', 'stale'), held.modified_date, incoming.modified_date) AS modified_date, action
FROM compared
