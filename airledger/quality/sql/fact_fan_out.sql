WITH built AS (
    SELECT iso3, emission_year, count(*)::DOUBLE AS fact_rows FROM {{ plans.fct_emissions_by_country }} GROUP BY ALL
), inputs(iso3, emission_year, input) AS (
    SELECT iso3, emission_year, 'total'
    FROM {{ plans.stg_national_totals }} JOIN {{ plans.stg_indicator_context }} USING (country_name)
    WHERE emission_year = observation_year
    UNION ALL SELECT iso3, observation_year, 'indicator' FROM {{ plans.stg_indicator_emissions }}
    UNION ALL SELECT iso3_country, emission_year, sector FROM {{ plans.inventory_rows }}
)
SELECT iso3, emission_year, count(*) FILTER (input = 'total') AS total_rows,
    count(*) FILTER (input = 'indicator') AS indicator_rows,
    count(*) FILTER (input = 'agriculture') AS agriculture_rows, count(*) FILTER (input = 'power') AS power_rows,
    count(*) FILTER (input = 'transportation') AS transportation_rows, count(*) FILTER (input = 'waste') AS waste_rows,
    count(*) FILTER (input = 'buildings') AS buildings_rows, fact_rows
FROM inputs JOIN built USING (iso3, emission_year)
GROUP BY ALL
HAVING fact_rows > total_rows
