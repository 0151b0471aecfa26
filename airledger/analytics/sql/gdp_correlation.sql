SELECT emission_year, count(*) AS country_count,
    CASE WHEN count(DISTINCT gdp_usd) > 1 AND count(DISTINCT total) > 1 THEN corr(gdp_usd, total) END AS correlation
FROM {{ analytics.facts }}
WHERE gdp_usd IS NOT NULL
GROUP BY ALL
