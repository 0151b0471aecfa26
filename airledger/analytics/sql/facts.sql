-- The country-and-year facts, with the total also under a short name.
SELECT *, total_emissions_mtco2 AS total FROM {{ plans.fct_country_year }}
