WITH stakes AS (
    SELECT sector, source_id, parent_name, max(overall_share_percent) AS share
    FROM {{ sources.sector_ownership }}
    WHERE parent_name IS NOT NULL AND overall_share_percent IS NOT NULL
    GROUP BY ALL
), owners AS (
    SELECT iso3_country, sector, emission_year, parent_name, sum(emissions_quantity * share / 100) AS tonnes
    FROM {{ analytics.current_reports }} JOIN stakes USING (sector, source_id)
    WHERE gas = 'co2' AND iso3_country IS NOT NULL AND start_time IS NOT NULL AND emissions_quantity > 0 AND share > 0
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * tonnes / sum(tonnes) OVER (PARTITION BY iso3_country, sector, emission_year) AS share_pct
    FROM owners
)
SELECT iso3_country, sector, emission_year, count(*) AS owner_count, sum(tonnes) AS attributed_tonnes,
    max(share_pct) AS largest_share_pct, sum(share_pct * share_pct) AS concentration_index
FROM shares
GROUP BY ALL
