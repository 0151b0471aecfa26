SELECT country_name, count(*) AS year_count,
    CASE WHEN count(DISTINCT renewable_pct) > 1 THEN regr_slope(power_emission_tonnes, renewable_pct) END AS slope,
    CASE
        WHEN count(DISTINCT renewable_pct) > 1 AND count(DISTINCT power_emission_tonnes) > 1
        THEN corr(power_emission_tonnes, renewable_pct)
    END AS correlation
FROM {{ analytics.facts }}
WHERE renewable_pct IS NOT NULL AND power_emission_tonnes IS NOT NULL
GROUP BY ALL
