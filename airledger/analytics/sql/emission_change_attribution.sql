WITH temperatures AS {{ analytics.yearly_temperatures }}, changes AS (
    SELECT pair.country_name, pair.emission_year, total - earlier.total AS change_mtco2,
        CASE
            WHEN gdp_usd > 0 AND earlier.gdp_usd > 0
            THEN (gdp_usd - earlier.gdp_usd) * (total / gdp_usd + earlier.total / earlier.gdp_usd) / 2
        END AS activity_mtco2,
        this_year.temperature_k - last_year.temperature_k AS temperature_change_k,
        renewable_pct - earlier.renewable_pct AS renewable_change_pct
    FROM {{ analytics.year_pairs }} AS pair
    LEFT JOIN temperatures AS this_year USING (country_name, emission_year)
    LEFT JOIN temperatures AS last_year
        ON last_year.country_name = pair.country_name AND last_year.emission_year = pair.emission_year - 1
), responses AS (
    SELECT country_name, regr_slope(change_mtco2 - activity_mtco2, temperature_change_k) AS per_kelvin
    FROM changes
    WHERE activity_mtco2 IS NOT NULL AND temperature_change_k IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND max(temperature_change_k) - min(temperature_change_k) >= 1e-6
)
SELECT country_name, emission_year, change_mtco2, activity_mtco2,
    CASE WHEN activity_mtco2 IS NOT NULL THEN per_kelvin * temperature_change_k END AS weather_mtco2,
    change_mtco2 - activity_mtco2 - coalesce(weather_mtco2, 0) AS policy_mtco2,
    CASE WHEN activity_mtco2 IS NULL THEN change_mtco2 END AS unexplained_mtco2,
    CASE
        WHEN change_mtco2 = 0 THEN NULL
        WHEN activity_mtco2 IS NULL THEN 'unexplained'
        WHEN activity_mtco2 / change_mtco2 >= greatest(weather_mtco2 / change_mtco2, policy_mtco2 / change_mtco2)
            THEN 'activity'
        WHEN weather_mtco2 / change_mtco2 >= policy_mtco2 / change_mtco2 THEN 'weather'
        ELSE 'policy'
    END AS main_cause,
    temperature_change_k, renewable_change_pct
FROM changes LEFT JOIN responses USING (country_name)
