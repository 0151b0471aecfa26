SELECT * EXCLUDE (iso2_code)
    RENAME (country AS country_name, iso3_code AS iso3, region AS region_name, year AS observation_year)
FROM {{ sources.indicator_context }}
WHERE COLUMNS(['country', 'year', 'iso3_code']) IS NOT NULL
