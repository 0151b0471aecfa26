WITH ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY emission_year ORDER BY power_facility_count DESC))::INT AS plants_rank,
        (rank() OVER (PARTITION BY emission_year ORDER BY renewable_pct))::INT AS renewables_rank
    FROM {{ analytics.facts }}
    WHERE renewable_pct IS NOT NULL AND power_facility_count > 0
)
SELECT emission_year,
    (row_number() OVER (PARTITION BY emission_year ORDER BY plants_rank + renewables_rank, country_name))::INT
        AS position,
    country_name, power_facility_count, renewable_pct, plants_rank, renewables_rank
FROM ranked
QUALIFY position <= 10
