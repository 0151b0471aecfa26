-- The inventory rows of all sectors that have a country and a quantity.
SELECT iso3_country, sector, subsector, emission_year, gas, emissions_quantity AS country_emission_tonnes
FROM {{ sources.sector_country }}
WHERE COLUMNS(['iso3_country', 'emissions_quantity']) IS NOT NULL
