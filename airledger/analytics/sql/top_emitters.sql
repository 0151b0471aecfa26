WITH facts AS {{ analytics.facts }}
SELECT (row_number() OVER (ORDER BY total DESC, country_name))::INT AS position, country_name, iso3, region_name,
    emission_year, total_emissions_mtco2
FROM facts
WHERE emission_year = (SELECT max(emission_year) FROM facts)
QUALIFY position <= 10
