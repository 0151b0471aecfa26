SELECT * RENAME (
    country AS country_name, iso2_code AS iso2, iso3_code AS iso3, region AS region_name, year AS observation_year
)
FROM {{ sources.indicator_emissions }}
WHERE COLUMNS(['country', 'year', 'iso3_code']) IS NOT NULL
