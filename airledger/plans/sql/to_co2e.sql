WITH converted AS (
    SELECT *, emissions_quantity
        * CASE coalesce(lower(trim(emissions_quantity_units, ' ')), 't')
            WHEN 't' THEN 1 WHEN 'tonnes' THEN 1 WHEN 'kt' THEN 1000 WHEN 'mt' THEN 1000000
        END
        * CASE gas WHEN 'co2' THEN 1 WHEN 'ch4' THEN 28 WHEN 'n2o' THEN 265 END AS co2e
    FROM {{ sources.sector_country }}
)
SELECT iso3_country, sector, emission_year, sum(co2e) AS co2e_tonnes, count(co2e) AS converted_rows,
    count(*) - count(co2e) AS skipped_rows
FROM converted
WHERE iso3_country IS NOT NULL AND emission_year IS NOT NULL
GROUP BY ALL
