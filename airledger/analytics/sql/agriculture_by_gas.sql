SELECT iso3_country AS iso3, emission_year,
    sum(country_emission_tonnes) FILTER (gas = 'co2') AS co2_tonnes,
    sum(country_emission_tonnes) FILTER (gas = 'ch4') AS ch4_tonnes,
    sum(country_emission_tonnes) FILTER (gas = 'n2o') AS n2o_tonnes,
    count(*) - count(*) FILTER (gas IN ('co2', 'ch4', 'n2o')) AS other_rows
FROM {{ plans.inventory_rows }}
WHERE sector = 'agriculture' AND emission_year IS NOT NULL
GROUP BY ALL
