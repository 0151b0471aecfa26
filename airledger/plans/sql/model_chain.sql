SELECT iso3, sector, subsector, emission_year, gas, emission_tonnes, facility_count
FROM {{ plans.sector_inventory }}
WHERE gas = 'ch4'
