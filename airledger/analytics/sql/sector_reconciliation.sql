SELECT country_name, emission_year, count(sector)::INT AS sectors_present, sum(emission_tonnes) AS sector_tonnes,
    total * 1000000 AS total_tonnes, sector_tonnes - total_tonnes AS gap_tonnes,
    sector_tonnes / nullif(total_tonnes, 0) AS ratio, abs(gap_tonnes) > 0.1 * abs(total_tonnes) AS flagged
FROM {{ analytics.facts }} LEFT JOIN {{ analytics.sector_mix }} USING (country_name, emission_year)
GROUP BY country_name, emission_year, total
