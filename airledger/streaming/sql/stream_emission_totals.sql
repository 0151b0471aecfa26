SELECT iso3_country, gas, year(start_time)::INT AS emission_year, count(*) AS report_count,
    count(DISTINCT source_id) AS facility_count, sum(emissions_quantity) AS emission_tonnes
FROM {{ plans.deduplicate_facility_rows }}
WHERE iso3_country IS NOT NULL
GROUP BY ALL
