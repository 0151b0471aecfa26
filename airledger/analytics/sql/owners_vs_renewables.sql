SELECT emission_year, count(*) AS country_count, avg(power_owner_count) AS avg_owner_count,
    CASE
        WHEN count(DISTINCT renewable_pct) > 1 AND count(DISTINCT power_owner_count) > 1
        THEN corr(renewable_pct, power_owner_count)
    END AS correlation
FROM {{ analytics.facts }}
WHERE renewable_pct IS NOT NULL AND power_owner_count IS NOT NULL
GROUP BY ALL
