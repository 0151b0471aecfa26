SELECT country, iso2_code, iso3_code, region, income_level, year,
    max(value) FILTER (code = 'NY.GDP.MKTP.CD') AS gdp_usd,
    max(value) FILTER (code = 'SP.POP.TOTL') AS population,
    max(value) FILTER (code = 'EG.USE.PCAP.KG.OE') AS energy_use_pc,
    max(value) FILTER (code = 'EG.ELC.RNEW.ZS') AS renewable_pct
FROM {{ ingest.indicator_values }}
GROUP BY ALL
HAVING coalesce(gdp_usd, population, energy_use_pc, renewable_pct) IS NOT NULL
