WITH facilities AS (
    SELECT iso3_country, sector, emission_year, source_id, sum(emissions_quantity) AS emission_tonnes
    FROM {{ sources.sector_sources }}
    WHERE gas = 'co2' AND COLUMNS(['source_id', 'iso3_country', 'start_time', 'emissions_quantity']) IS NOT NULL
    GROUP BY ALL
)
SELECT iso3_country, sector, emission_year,
    (row_number() OVER (peers ORDER BY round(emission_tonnes, 3) DESC, source_id))::INT AS position,
    source_id, emission_tonnes, 100 * emission_tonnes / nullif(sum(emission_tonnes) OVER peers, 0) AS share_pct
FROM facilities
WINDOW peers AS (PARTITION BY iso3_country, sector, emission_year)
QUALIFY position <= 10
