SELECT inventory.* RENAME (iso3_country AS iso3, country_emission_tonnes AS emission_tonnes), farms.*
FROM {{ plans.inventory_rows }} AS inventory
LEFT JOIN LATERAL (
    SELECT count(DISTINCT source_name), count(DISTINCT parent_name), avg(overall_share_percent)
    FROM {{ sources.sector_ownership }} AS stake
    WHERE stake.sector = inventory.sector AND stake.iso3_country = inventory.iso3_country
        AND stake.source_subsector = inventory.subsector
    GROUP BY stake.sector
) AS farms(facility_count, owner_count, avg_ownership_share) ON true
WHERE inventory.sector = 'agriculture'
