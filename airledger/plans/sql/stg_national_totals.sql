SELECT * RENAME (year AS emission_year, country AS country_name)
FROM {{ sources.national_totals }}
WHERE COLUMNS(*) IS NOT NULL
