-- The raw table with NaN as null, and the year that each period starts in.
SELECT * REPLACE (
    nullif(lat, 'NaN') AS lat, nullif(lon, 'NaN') AS lon, nullif(emissions_quantity, 'NaN') AS emissions_quantity,
    nullif(activity, 'NaN') AS activity, nullif(emissions_factor, 'NaN') AS emissions_factor,
    nullif(capacity, 'NaN') AS capacity, nullif(capacity_factor, 'NaN') AS capacity_factor
), year(start_time)::INT AS emission_year
FROM sector_sources
