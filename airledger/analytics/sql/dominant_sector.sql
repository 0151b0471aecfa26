SELECT country_name, emission_year, sector, emission_tonnes, income_level, region_name
FROM {{ analytics.sector_mix }} JOIN {{ analytics.facts }} USING (country_name, emission_year)
QUALIFY row_number() OVER (PARTITION BY country_name, emission_year ORDER BY round(emission_tonnes, 3) DESC, sector) = 1
