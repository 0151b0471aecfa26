-- Each facility report once, in its latest version.
SELECT DISTINCT ON (source_id, gas, start_time) *
FROM {{ sources.sector_sources }}
WHERE source_id IS NOT NULL AND gas IS NOT NULL AND start_time IS NOT NULL
ORDER BY modified_date DESC, emissions_quantity DESC, iso3_country DESC, sector DESC, subsector DESC, source_type DESC,
    activity_units DESC, activity DESC, end_time DESC
