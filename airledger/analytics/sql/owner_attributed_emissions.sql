WITH stakes AS (
    SELECT sector, source_id, parent_name, max(overall_share_percent) AS share
    FROM {{ sources.sector_ownership }}
    WHERE parent_name IS NOT NULL AND overall_share_percent IS NOT NULL
    GROUP BY ALL
)
SELECT parent_name, gas, emission_year, sum(emissions_quantity * share / 100) AS attributed_tonnes,
    count(DISTINCT source_id) AS facility_count, count(DISTINCT iso3_country) AS country_count
FROM {{ sources.sector_sources }} JOIN stakes USING (sector, source_id)
WHERE gas IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity IS NOT NULL
GROUP BY ALL
