-- What the facilities of each inventory figure add up to when every row is paired with each of its owners.
SELECT facility.iso3_country, sector, subsector, emission_year, gas,
    count(DISTINCT source_id) AS facility_count, count(DISTINCT facility.source_name) AS operator_count,
    count(DISTINCT parent_name) AS owner_count, count(DISTINCT parent_entity_type) AS entity_types,
    sum(emissions_quantity) AS sources_emission_tonnes
FROM {{ sources.sector_sources }} AS facility LEFT JOIN sector_ownership USING (sector, source_id)
GROUP BY ALL
