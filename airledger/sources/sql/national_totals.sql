-- The raw table with NaN as null.
SELECT * REPLACE (nullif(emissions_mtco2, 'NaN') AS emissions_mtco2) FROM national_totals
