-- The raw table with NaN as null.
SELECT * REPLACE (
    nullif(gdp_usd, 'NaN') AS gdp_usd, nullif(population, 'NaN') AS population,
    nullif(energy_use_pc, 'NaN') AS energy_use_pc, nullif(renewable_pct, 'NaN') AS renewable_pct
)
FROM indicator_context
