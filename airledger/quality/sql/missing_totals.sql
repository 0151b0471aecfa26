SELECT country AS country_name, year AS emission_year,
    if(max(emissions_mtco2) IS NULL, 'missing', 'zero') AS flag, count(*) AS row_count
FROM {{ sources.national_totals }}
WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY country, year
HAVING coalesce(max(emissions_mtco2), 0) = 0
