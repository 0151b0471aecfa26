SELECT country_name, observation_year, round(co2_kt + methane_kt + nitrous_oxide_kt, 6) AS total_mtco2e,
    100 * (methane_kt + nitrous_oxide_kt) / nullif(total_mtco2e, 0) AS non_co2_pct,
    (rank() OVER (PARTITION BY observation_year ORDER BY total_mtco2e DESC))::INT AS ghg_rank,
    (rank() OVER (PARTITION BY observation_year ORDER BY co2_kt DESC))::INT AS co2_rank
FROM {{ plans.stg_indicator_emissions }}
WHERE total_mtco2e IS NOT NULL AND region_name IS DISTINCT FROM 'Aggregates'
