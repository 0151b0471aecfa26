-- The raw table with NaN as null.
SELECT * REPLACE (
    nullif(co2_kt, 'NaN') AS co2_kt, nullif(co2_per_capita, 'NaN') AS co2_per_capita,
    nullif(methane_kt, 'NaN') AS methane_kt, nullif(nitrous_oxide_kt, 'NaN') AS nitrous_oxide_kt
)
FROM indicator_emissions
