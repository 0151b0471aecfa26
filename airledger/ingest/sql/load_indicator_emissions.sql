SELECT country, iso2_code, iso3_code, region, income_level, year,
    max(value) FILTER (code = 'EN.GHG.CO2.MT.CE.AR5') AS co2_kt,
    max(value) FILTER (code = 'EN.GHG.CO2.PC.CE.AR5') AS co2_per_capita,
    max(value) FILTER (code = 'EN.GHG.CH4.MT.CE.AR5') AS methane_kt,
    max(value) FILTER (code = 'EN.GHG.N2O.MT.CE.AR5') AS nitrous_oxide_kt
FROM {{ ingest.indicator_values }}
GROUP BY ALL
HAVING coalesce(co2_kt, co2_per_capita, methane_kt, nitrous_oxide_kt) IS NOT NULL
