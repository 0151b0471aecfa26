SELECT region_name, emission_year, count(*) AS country_count,
    100 * sum(transportation_emission_tonnes) / nullif(sum(total) * 1000000, 0) AS transportation_share_pct,
    100 * sum(power_emission_tonnes) / nullif(sum(total) * 1000000, 0) AS power_share_pct,
    if(sum(transportation_emission_tonnes) > sum(power_emission_tonnes), 'transportation', 'power') AS larger_sector
FROM {{ analytics.facts }}
WHERE region_name IS NOT NULL AND transportation_emission_tonnes IS NOT NULL AND power_emission_tonnes IS NOT NULL
GROUP BY ALL
