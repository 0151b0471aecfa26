-- The raw table with NaN as null, and the year that each period starts in.
SELECT * REPLACE (nullif(emissions_quantity, 'NaN') AS emissions_quantity), year(start_time)::INT AS emission_year
FROM sector_country
