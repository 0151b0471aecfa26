SELECT country_name, emission_year, gdp_usd - earlier.gdp_usd AS gdp_change_usd,
    total - earlier.total AS emissions_change_mtco2
FROM {{ analytics.year_pairs }}
WHERE gdp_usd > earlier.gdp_usd AND total <= earlier.total
