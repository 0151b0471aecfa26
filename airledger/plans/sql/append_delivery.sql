-- Two deliveries to an empty warehouse.
WITH delivered AS (
    SELECT 1 AS delivery, source_id, gas, start_time, modified_date, emissions_quantity
    FROM {{ sources.sector_sources }}
    UNION ALL
    SELECT 2, source_id, gas, start_time, modified_date, emissions_quantity FROM {{ ingest.load_facility_rows }}
), judged AS (
    SELECT *, source_id IS NULL OR gas IS NULL OR start_time IS NULL AS set_aside,
        NOT set_aside AND row_number() OVER (
            PARTITION BY source_id, gas, start_time ORDER BY delivery, modified_date DESC, emissions_quantity DESC
        ) = 1 AS added
    FROM delivered
), counted AS (
    SELECT delivery, gas, year(start_time)::INT AS emission_year, count(*) AS rows_delivered,
        count(*) FILTER (set_aside) AS rows_set_aside, count(*) FILTER (added) AS rows_added,
        count(*) FILTER (NOT set_aside AND NOT added) AS rows_skipped, sum(emissions_quantity) FILTER (added) AS tonnes
    FROM judged
    GROUP BY ALL
)
SELECT * EXCLUDE (tonnes), (sum(rows_added) OVER so_far)::BIGINT AS rows_after,
    sum(tonnes) OVER so_far AS emission_tonnes
FROM counted
WINDOW so_far AS (PARTITION BY gas, emission_year ORDER BY delivery)
