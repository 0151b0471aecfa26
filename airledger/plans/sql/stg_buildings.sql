SELECT * RENAME (iso3_country AS iso3, country_emission_tonnes AS emission_tonnes)
FROM {{ plans.inventory_rows }}
WHERE sector = 'buildings'
