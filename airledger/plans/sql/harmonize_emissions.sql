WITH totals AS (
    SELECT 'national_totals' AS dataset, iso3 AS code, year, 'co2' AS gas, emissions_mtco2 AS megatonnes
    FROM {{ sources.national_totals }} JOIN {{ plans.resolve_countries }} USING (country)
    UNION ALL
    SELECT 'indicator_emissions', iso3_code, year, unnest(['co2', 'ch4', 'n2o']),
        unnest([co2_kt, methane_kt, nitrous_oxide_kt])
    FROM {{ sources.indicator_emissions }}
    WHERE region IS DISTINCT FROM 'Aggregates'
), records AS (
    SELECT dataset, upper(trim(code, ' ')) AS iso3, year AS emission_year, 'total' AS sector, gas,
        1e6 * max(megatonnes) AS co2e
    FROM totals
    GROUP BY ALL
    UNION ALL
    SELECT 'sector_country', upper(trim(iso3_country, ' ')) AS iso3, emission_year, sector, gas,
        tonnes * CASE gas WHEN 'co2' THEN 1 WHEN 'ch4' THEN 28 WHEN 'n2o' THEN 265 END AS co2e
    FROM {{ sources.inventory_tonnes }}
    QUALIFY row_number() OVER (
        PARTITION BY iso3, sector, subsector, gas, start_time ORDER BY modified_date DESC, co2e DESC
    ) = 1
)
SELECT dataset, iso3, emission_year, sector, gas, count(*) AS record_count, sum(co2e) AS co2e_tonnes
FROM records
WHERE iso3 <> '' AND emission_year IS NOT NULL AND co2e IS NOT NULL
GROUP BY ALL
