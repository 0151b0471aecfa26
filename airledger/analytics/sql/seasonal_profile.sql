WITH monthly AS (
    SELECT *, avg(emissions_quantity) OVER (PARTITION BY iso3_country, sector, gas) AS overall
    FROM {{ sources.sector_sources }}
    WHERE date_trunc('month', start_time) = date_trunc('month', end_time)
        AND iso3_country IS NOT NULL AND gas IS NOT NULL AND emissions_quantity IS NOT NULL
)
SELECT iso3_country, sector, gas, month(start_time)::INT AS month_of_year, count(*) AS row_count,
    avg(emissions_quantity) AS mean_tonnes, avg(emissions_quantity) / nullif(max(overall), 0) AS seasonal_index
FROM monthly
GROUP BY ALL
