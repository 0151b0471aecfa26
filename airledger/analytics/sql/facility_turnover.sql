WITH facilities AS (
    SELECT iso3_country, sector, source_id, emission_year, sum(emissions_quantity) AS tonnes
    FROM {{ analytics.current_reports }}
    WHERE gas = 'co2' AND source_id IS NOT NULL AND iso3_country IS NOT NULL AND start_time IS NOT NULL
        AND emissions_quantity IS NOT NULL
    GROUP BY ALL
), year_before AS (
    SELECT iso3_country, sector, source_id, emission_year + 1 AS emission_year, tonnes AS earlier FROM facilities
)
SELECT iso3_country, sector, emission_year,
    count(*) FILTER (earlier IS NULL) AS new_count, count(*) FILTER (tonnes IS NULL) AS gone_count,
    coalesce(sum(tonnes) FILTER (earlier IS NULL), 0) AS new_tonnes,
    coalesce(sum(earlier) FILTER (tonnes IS NULL), 0) AS gone_tonnes,
    coalesce(sum(tonnes - earlier), 0) AS continuing_change_tonnes,
    sum(coalesce(tonnes, 0) - coalesce(earlier, 0)) AS change_tonnes
FROM facilities FULL JOIN year_before USING (iso3_country, sector, source_id, emission_year)
GROUP BY ALL
HAVING count(tonnes) > 0 AND count(earlier) > 0
