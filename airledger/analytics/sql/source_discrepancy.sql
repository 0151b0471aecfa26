SELECT country_name, count(*) AS year_count, avg(abs(wb_co2_kt - total)) AS mean_absolute_gap,
    max(abs(wb_co2_kt - total)) AS max_absolute_gap, sum(wb_co2_kt) / nullif(sum(total), 0) AS ratio
FROM {{ analytics.facts }}
WHERE wb_co2_kt IS NOT NULL
GROUP BY ALL
