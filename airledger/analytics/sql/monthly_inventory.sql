WITH figures AS (
    SELECT DISTINCT ON (iso3_country, sector, subsector, start_time) *
    FROM {{ sources.inventory_tonnes }}
    WHERE gas = 'co2' AND iso3_country IS NOT NULL AND start_time IS NOT NULL
    ORDER BY modified_date DESC, tonnes DESC
), years AS (
    SELECT iso3_country, sector, emission_year, sum(tonnes) AS tonnes FROM figures WHERE tonnes IS NOT NULL GROUP BY ALL
), reported AS (
    SELECT iso3_country, sector, date_trunc('month', start_time)::DATE AS month_start,
        sum(emissions_quantity) AS facility_tonnes
    FROM {{ analytics.current_reports }}
    WHERE gas = 'co2' AND date_trunc('month', start_time) = date_trunc('month', end_time)
    GROUP BY ALL
), months AS (
    SELECT *,
        count(*) FILTER (facility_tonnes > 0) OVER (PARTITION BY iso3_country, sector, emission_year) = 12 AS known
    FROM (SELECT *, make_date(emission_year, unnest(range(1, 13)), 1) AS month_start FROM years)
    LEFT JOIN reported USING (iso3_country, sector, month_start)
), weighted AS (
    SELECT *, if(known, facility_tonnes, day(last_day(month_start))) AS weight FROM months
)
SELECT iso3_country, sector, month_start,
    tonnes * weight / sum(weight) OVER (PARTITION BY iso3_country, sector, emission_year) AS emission_tonnes,
    if(known, 'facilities', 'calendar') AS basis
FROM weighted
