SELECT income_level, emission_year, count(*) AS country_count, avg(share_pct) AS avg_share_pct,
    count(*) FILTER (share_pct > 25) / count(*) AS heavy_fraction
FROM {{ analytics.sector_mix }} JOIN {{ analytics.facts }} USING (country_name, emission_year)
WHERE sector = 'agriculture' AND income_level IS NOT NULL AND total <> 0
GROUP BY ALL
