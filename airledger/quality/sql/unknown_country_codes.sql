WITH unknown_codes AS (
    SELECT iso3_country, count(*) AS row_count, sum(emissions_quantity) FILTER (gas = 'co2') AS emission_tonnes
    FROM {{ sources.sector_country }} ANTI JOIN indicator_context ON iso3_code = iso3_country
    GROUP BY ALL
)
SELECT unknown_codes.*, min(iso3_code) AS likely_code
FROM unknown_codes LEFT JOIN indicator_context ON lower(trim(iso3_code, ' ')) = lower(trim(iso3_country, ' '))
GROUP BY ALL
